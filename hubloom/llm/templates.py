"""Normalize text to a template by replacing numbers, names and units with typed placeholders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Kana and Han characters are written without spaces, so each character is its own token.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD_PATTERN = rf"[a-zA-Z[\pL\pM&&[^{_CJK_RANGES}]]]++"
_TOKEN_PATTERN = rf"{_WORD_PATTERN}|[0-9]++(?:[.,][0-9]++)*+|[{_CJK_RANGES}\pN]"

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()

# Units of length, mass, volume, time, money and physics that form their plural with "s".
_UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre
    milligram gram kilogram ton tonne ounce pound
    milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year
    cent dollar euro rupee ruble
    degree joule calorie watt kilowatt volt ampere ohm
""".split()

# Unit abbreviations and units with irregular plurals.
_UNIT_FORMS = """
    mm cm m km ft yd mi inch inches foot feet
    mg g kg oz lb lbs ml l gal
    ms sec min h hr hrs mph kph
    usd eur gbp yen yuan
    percent celsius fahrenheit kelvin kj kcal kw kwh hz
""".split()

# English words that start a question or instruction. Not treated as parameters when capitalized.
_SENTENCE_STARTERS = """
    what who whom whose which when where why how is are was were do does did can could would should
    the an if in on at of for from to by with there this that these those each every
    add subtract multiply divide calculate compute convert solve simplify evaluate find sort round
    compare express estimate name list give write explain describe define translate let suppose
""".split()


def tokens(text: Column) -> Column:
    """Tokenize text into words and numbers, preserving case and dropping punctuation and symbols."""
    return F.regexp_extract_all(
        F.replace(text, F.lit("ß"), F.lit("ss")), F.lit(_TOKEN_PATTERN), 0
    )


def values(raw_tokens: Column) -> Column:
    """Lowercase each token."""
    return F.transform(raw_tokens, lambda token: F.lower(token))


def build_template(raw_tokens: Column, lowercase_tokens: Column) -> Column:
    """Return the lowercased tokens with numbers, units and names replaced by placeholders.

    Any mixed-case word counts as a name. This includes the first word of a sentence, which is
    harmless because the benchmark and the corpus are normalized the same way.
    """
    units = [*_UNIT_WORDS, *(f"{unit}s" for unit in _UNIT_WORDS), *_UNIT_FORMS]

    def normalize_token(token: Column, value: Column) -> Column:
        # Digits are the only characters of a token that sort before "a".
        return (
            F.when((value < "a") | value.isin(_NUMBER_WORDS), NUMBER)
            .when(value.isin(units), UNIT)
            .when((token != value) & (token != F.upper(token)), NAME)
            .otherwise(value)
        )

    return F.zip_with(raw_tokens, lowercase_tokens, normalize_token)


def is_slot(token: Column) -> Column:
    """Return whether a template token is a placeholder."""
    return token.isin(NUMBER, NAME, UNIT)


def is_wording(token: Column, value: Column) -> Column:
    """Return whether a template token with lowercased ``value`` is fixed text, not a parameter."""
    return ~is_slot(token) | value.isin(_SENTENCE_STARTERS)
