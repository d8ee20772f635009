"""Data skew tests: one source, line and text each cover at least half the rows, with broadcasts disabled."""

from collections import Counter

import pytest

from martkit import scratch
from martkit.llm.decontamination import decontaminate
from martkit.llm.line_dedup import drop_repeated_lines
from martkit.llm.mixing import MixConfig, mix_sources, weights_by_name, plan_mix
from martkit.llm.simhash import drop_near_duplicates
from martkit.session import overridden
from tests.compare import LARGE_DATA_SETTINGS
from tests.llm.texts import generate_text

NUM_DUPLICATES = 2_400
BANNER = generate_text("banner", 15)
COPIED = generate_text("copied", 15)


@pytest.fixture
def docs(spark, frame, monkeypatch):
    """Yield a skewed corpus: half exact duplicates, half pairs sharing a line, all with the same banner."""
    rows = [(i, f"{BANNER}\n{COPIED}\n{COPIED}", "hot") for i in range(NUM_DUPLICATES)]
    for i in range(NUM_DUPLICATES, 2 * NUM_DUPLICATES):
        rows.append(
            (
                i,
                f"{generate_text(i // 2, 15)}\n{BANNER}\n{generate_text(('own', i), 15)}",
                "other",
            )
        )
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", -1)
    with overridden(spark, LARGE_DATA_SETTINGS):
        yield frame(rows, "doc_id bigint, text string, source string")


def collect_doc_ids(docs):
    return sorted(row.doc_id for row in docs.select("doc_id").collect())


def test_line_dedup_keeps_first_occurrence(docs):
    seen, expected = set(), {}
    for doc_id, text, _ in sorted(docs.collect()):
        lines = [line for line in dict.fromkeys(text.split("\n")) if line not in seen]
        seen.update(lines)
        expected[doc_id] = "\n".join(lines)
    assert (
        dict(drop_repeated_lines(docs).select("doc_id", "text").collect()) == expected
    )


def test_near_dedup_keeps_one_document_per_group(docs):
    assert collect_doc_ids(drop_near_duplicates(docs)) == [
        0,
        *range(NUM_DUPLICATES, 2 * NUM_DUPLICATES),
    ]


def test_decontamination_removes_all_contaminated_duplicates(docs, frame):
    benchmark_df = frame([(1, COPIED)], "item_id int, text string")
    assert collect_doc_ids(decontaminate(docs, benchmark_df)) == list(
        range(NUM_DUPLICATES, 2 * NUM_DUPLICATES)
    )


def test_skewed_source_is_sampled_by_weight(docs):
    mixed_df = mix_sources(
        docs, MixConfig(weights_by_name({"hot": 1, "other": 3}))
    ).select("source")
    assert Counter(row.source for row in mixed_df.collect()) == {
        "hot": 1_200,
        "other": 3_600,
    }


def test_mix_plan_distributes_hot_key_across_partitions(spark, docs):
    skewed_df = docs.selectExpr(
        "if(source = 'hot', NULL, doc_id) AS doc_id", "text", "source"
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan_df = plan_mix(
            skewed_df.repartition(8), MixConfig(weights_by_name({}, others=1))
        )
        rows = plan_df.selectExpr(
            "source", "taken", "spark_partition_id() AS task"
        ).collect()
    assert Counter(row[:2] for row in rows) == {
        ("hot", 45): NUM_DUPLICATES,
        ("other", 45): NUM_DUPLICATES,
    }
    assert len({row.task for row in rows if row.source == "hot"}) > 2
