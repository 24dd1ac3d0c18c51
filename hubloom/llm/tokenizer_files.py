"""Load pretrained tokenizers from files. This module does not train tokenizers."""

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path

import sentencepiece
import tokenizers

_LIBRARY_BY_SUFFIX = {".model": "sentencepiece", ".json": "tokenizers"}


@dataclass(frozen=True)
class TokenizerFile:
    """A serialized tokenizer. It is shipped with the job, so executors need no local file."""

    library: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Read a ``.model`` or ``.json`` file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in _LIBRARY_BY_SUFFIX:
            raise ValueError(f"{path} is neither a .model nor a .json tokenizer")
        return cls(_LIBRARY_BY_SUFFIX[path.suffix], path.read_bytes())

    @property
    def version_digest(self) -> str:
        """A SHA-256 digest that changes whenever the file content or library version changes."""
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts tokens without truncating or adding special tokens."""
        if self.library == "sentencepiece":
            processor = self._processor()
            return lambda text: len(processor.encode(text))
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))

    def scored_pieces(self) -> dict[bytes, float]:
        """Return the score of each regular SentencePiece piece, keyed by its decoded bytes."""
        if self.library != "sentencepiece":
            raise ValueError("only a SentencePiece model has scored pieces")
        model = self._processor()
        return {
            model.id_to_piece(piece_id)
            .replace("▁", " ")
            .encode(): model.get_score(piece_id)
            for piece_id in range(model.vocab_size())
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }

    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)
