import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import replace_random_words, make_df, random_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
GERMAN_SYLLABLES = "sch ein ung keit ber".split()
EXTRA_COLUMNS = ("kept", "rate", "contaminated", "copy", "text_key", "further_0")
FOOTER = "read more on our other pages"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write the pipeline's input tables and return their directory.

    IDs up to 62 are valid, 100-103 are low quality, 110, 111 and 122 are exact or near
    duplicates, and 120-121 are contaminated with benchmark text.
    """
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = random_text(rng, 30)
    texts = {
        i: random_text(rng, 200, GERMAN_SYLLABLES) if i % 2 else random_text(rng, 200)
        for i in range(60)
    }
    texts |= {100: "too short", 101: None, 102: "", 103: "again and " * 50}
    texts |= {
        110: texts[20],
        111: replace_random_words(rng, texts[22], 1),
        120: f"{random_text(rng, 80)} {benchmark_text}",
    }
    texts |= {i: f"{texts[i]}\n{FOOTER}" for i in range(10)} | {
        None: random_text(rng, 3000)
    }
    rows = [
        (i, t, "de" if i and i % 2 else "en", "host", None) for i, t in texts.items()
    ]
    rows += [rows[30], (60, random_text(rng, 200), None, None, None)]
    long_text = "\n".join(random_text(rng, 500) for _ in range(120))
    rows += [
        (121, f"{long_text} {benchmark_text}", "en", "host", None),
        (122, long_text, "en", "host", None),
    ]
    rows += [
        (
            62,
            " ".join(f"{random_text(rng, 3)} {'z' * 5000}" for _ in range(50)),
            "en",
            None,
            None,
        )
    ]
    labels = [(i, 1) for i in (*range(20), 60, None)]
    extra_columns = dict.fromkeys([*EXTRA_COLUMNS, "slot", "Shard"], F.lit("given"))
    tables = {
        "documents": make_df(spark, rows, SCHEMA).withColumns(extra_columns),
        "benchmark": make_df(spark, [(1, benchmark_text)], "item_id long, text string"),
        "labels": make_df(spark, labels, "doc_id long, quality int"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        rows_by_stage[name] = docs.collect()

    ids = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in rows_by_stage.items()
    }
    assert ids["input"] - ids["quality_rules"] == Counter([100, 101, 102, 103])
    assert ids["quality_rules"] - ids["near_dedup"] == Counter([30, 110, 111, 122])
    assert ids["near_dedup"] - ids["decontamination"] == Counter([120, 121])
    assert ids["mixing"] == ids["sharding"]
    final_rows = rows_by_stage["sharding"]
    n_german_words = sum(
        len(row.text.split()) for row in final_rows if row.lang == "de"
    )
    assert n_german_words / sum(
        len(r.text.split()) for r in final_rows
    ) == pytest.approx(17 / 67, abs=0.08)
    assert all(
        FOOTER not in row.text and row.n_chars == len(row.text) for row in final_rows
    )
    assert {row[name] for row in final_rows for name in EXTRA_COLUMNS} == {"given"}
    assert sorted(row.slot * 24 + row.shard for row in final_rows) == list(
        range(len(final_rows))
    )


def test_pipeline_handles_empty_corpus(spark, data_dir, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        df = spark.read.parquet(f"{data_dir}/{name}.parquet")
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns[-2:] == ["shard", "slot"]
    assert result_df.collect() == []
