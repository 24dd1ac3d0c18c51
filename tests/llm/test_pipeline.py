from collections import Counter

import pytest

import corpus_pipeline
from hubloom.runtime import materialize
from hubloom.sources.tables import replace_table
from tests.frames import create_df
from tests.llm.documents import (
    assert_rows_unchanged,
    random_text,
    with_clashing_columns,
)

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"
BENCHMARK_TEXT = random_text(100, 20, "aeiklnst")


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    benchmark_df = create_df(
        spark, "item_id bigint, text string", [(1, BENCHMARK_TEXT)]
    )
    replace_table(benchmark_df, str(tmp_path), "benchmark")
    return str(tmp_path)


def test_each_stage_removes_only_its_target_rows(spark, data_dir):
    clean = [(n, random_text(n, 40, "aeiklnst"), "north", "web") for n in range(10)]
    clean += [(n, random_text(n, 40, "аеиклнст"), "east", None) for n in range(10, 20)]
    clean += [(20, random_text(20, 20_000, "aeiklnst"), None, "web")]
    clean += [(None, random_text(21, 9, "нст"), None, None)]
    no_language = [
        (30, None, "north", "web"),
        (31, "", None, "web"),
        (32, "1 + 2", "east", "web"),
    ]
    exact_duplicates = [(-1, *clean[0][1:]), clean[1]]
    near_duplicates = [(40, clean[20][1] + " tail", "north", "web")]
    contaminated = [
        (50, f"{random_text(50, 30, 'aeiklnst')} {BENCHMARK_TEXT}", "north", "web")
    ]

    removed_by_stage = [no_language, exact_duplicates, near_duplicates, contaminated]
    docs = input_df = with_clashing_columns(
        create_df(spark, DOCS_SCHEMA, sum(removed_by_stage, clean))
    )
    for stages_run, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        docs = materialize(stage(spark, docs, data_dir), name)
        assert_rows_unchanged(
            docs,
            input_df,
            [row[0] for row in sum(removed_by_stage[stages_run:], clean)],
        )

    mixed_counts = Counter(
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    )
    assert set(mixed_counts) == set(docs.collect())
    assert {count for row, count in mixed_counts.items() if row.source is None} == {2}
    assert {count for row, count in mixed_counts.items() if row.source == "web"} == {
        1,
        2,
    }


def test_empty_input_passes_through_all_stages(spark, data_dir):
    docs = replace_table(create_df(spark, DOCS_SCHEMA, []), data_dir, "documents")
    result = corpus_pipeline.run(spark, data_dir)
    assert result.dtypes == docs.dtypes and result.isEmpty()
