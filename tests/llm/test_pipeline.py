"""Test the corpus pipeline stage by stage and end to end."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    make_edge_case_rows,
    make_document,
    generate_text,
    write_tables,
)
from tests.support import collect_multiset
from vigilake.llm.corpus import read_corpus_table, settled

BENCHMARK_ITEM = {"item_id": 0, "text": generate_text(999, 30)}
STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_drops_only_targeted_documents(spark, tmp_path):
    clean_rows = [
        make_document(
            n,
            generate_text(n, 60, ("aa", "bb", "cc")[n % 3]),
            lang=("aa", "bb", "cc")[n % 3],
            source="ab"[n % 2],
        )
        for n in range(120)
    ]
    bad_rows = [
        make_document(200, "1234 5678", source="a"),
        make_document(201, clean_rows[3]["text"].upper(), source="a"),
        make_document(
            202, f"{generate_text(202, 90)} {BENCHMARK_ITEM['text']}", source="a"
        ),
    ]
    data_dir = write_tables(tmp_path, clean_rows + bad_rows, [BENCHMARK_ITEM])

    docs, expected_ids = read_corpus_table(spark, data_dir), {
        *range(120),
        200,
        201,
        202,
    }
    for name, dropped_id in (
        ("language_id", 200),
        ("near_dedup", 201),
        ("decontamination", 202),
    ):
        docs, expected_ids = settled(
            STAGES[name](spark, docs, data_dir)
        ), expected_ids - {dropped_id}
        assert sorted(collect_multiset(docs, "doc_id").elements()) == [
            (doc_id,) for doc_id in sorted(expected_ids)
        ]

    shards = corpus_pipeline.run(spark, data_dir)
    assert shards.columns == [*docs.columns, "shard", "slot"]
    assert collect_multiset(shards, "source") == {
        ("a",): round(120 * 5 / 7),
        ("b",): round(120 * 2 / 7),
    }
    assert set(collect_multiset(shards, "shard", "slot")) == {
        (shard, slot) for shard in range(40) for slot in range(3)
    }


@pytest.mark.parametrize("name", STAGES)
def test_stage_does_not_modify_edge_case_rows(spark, awkward, tmp_path, name):
    result = STAGES[name](spark, awkward, write_tables(tmp_path, [], [BENCHMARK_ITEM]))
    assert result.columns == awkward.columns + ["shard", "slot"] * (name == "sharding")
    assert (
        set()
        < set(collect_multiset(result, *awkward.columns))
        <= set(collect_multiset(awkward))
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()[:3]])
def test_empty_or_fully_filtered_corpus_produces_no_shards(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, rows)).count() == 0
