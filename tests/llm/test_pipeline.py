import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMNS, replace_every_nth_word, run_sql
from tests.results import collect_unordered, collect_ordered
from vacancylake.operators.staging import stage
from vacancylake.session import create_literal_df

GOOD_TEXTS_SQL = """
SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND n_chars > 3000 ORDER BY doc_id
"""


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    # Inject synthetic documents built by reversing the word order of sample texts.
    words_a, words_b, words_c, *remaining_texts = (
        text.split(" ")[::-1]
        for text in run_sql(sample_dir, GOOD_TEXTS_SQL)["text"].to_pylist()
    )
    benchmark_text = run_sql(sample_dir, "SELECT min(text) AS text FROM benchmark")[
        "text"
    ][0].as_py()
    synthetic_texts = {
        -9: words_a,
        -8: words_a,
        -7: replace_every_nth_word(words_a, 300),
        -6: [*words_b, benchmark_text],
        -5: words_c,
        -4: ["spam"] * 500,
        -3: [],
    }
    edge_cases = [
        (-2, None),
        (-1, " ".join(word for text in remaining_texts for word in text)),
        (None, " ".join(words_b)),
        (-3, ""),
    ]
    rows = [
        *((doc_id, " ".join(words)) for doc_id, words in synthetic_texts.items()),
        *edge_cases,
    ]
    sample_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    docs = sample_df.unionByName(
        create_literal_df(spark, rows, "doc_id long, text string"),
        allowMissingColumns=True,
    )
    docs = docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})

    columns = docs.columns
    id_counts_by_stage = [collect_unordered(docs, "doc_id")]
    for name, transform in corpus_pipeline.STAGES:
        docs = stage(transform(spark, docs, sample_dir))
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")
        id_counts_by_stage.append(collect_unordered(docs, "doc_id"))
    raw, filtered, deduplicated, decontaminated, mixed, sharded = id_counts_by_stage

    assert (
        raw > filtered > deduplicated > decontaminated
        and mixed.keys() < decontaminated.keys()
        and sharded == mixed
    )
    assert -4 not in filtered and {-9, -8, -7, -6, -5, None} <= filtered.keys()
    assert (
        {-8, -7} <= (filtered - deduplicated).keys()
        and -6 in deduplicated - decontaminated
        and {-9, -5, None} <= decontaminated.keys()
    )
    assert {copies for doc_id, copies in mixed.items() if doc_id != -3} == {1, 2}
    assert sorted(
        collect_ordered(docs.select(F.col("slot") * 24 + F.col("shard")))
    ) == list(range(mixed.total()))
    assert collect_unordered(docs, *CONFLICTING_COLUMNS).keys() == {CONFLICTING_COLUMNS}


def test_empty_tables_produce_no_shards(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_table = pa.Table.from_pylist(
            [], pq.read_schema(f"{sample_dir}/{name}.parquet")
        )
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
