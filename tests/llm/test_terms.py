import pyarrow as pa
from pyspark import SparkContext

from lakeshore.llm.lm_scoring import split_terms
from lakeshore.llm.terms import count_terms, sum_terms, with_rows


def test_rows_keep_their_numbers_when_executors_come_or_go(spark, tmp_path):
    spark.range(200_000).selectExpr("id AS doc_id", "repeat(sha2(string(id), 256), 4) AS text").coalesce(1).write.option("parquet.block.size", 1 << 20).parquet(f"{tmp_path}/docs")
    cores, cost = "spark.sql.leafNodeDefaultParallelism", "spark.sql.files.openCostInBytes"
    before = spark.conf.get(cost)
    spark.conf.set(cost, 1024)
    try:
        seen = []
        for n in (2, 7):
            # What Spark takes for the number of cores at the time of reading.
            spark.conf.set(cores, n)
            rows = with_rows(spark.read.parquet(f"{tmp_path}/docs"))
            seen.append((rows.rdd.getNumPartitions(), rows.selectExpr("sum(xxhash64(doc_id, row) % 1000003)", "count(DISTINCT row)").first()))
    finally:
        spark.conf.unset(cores)
        spark.conf.set(cost, before)
    assert seen[0] == seen[1] and seen[0][0] > 1 and seen[0][1][1] == 200_000


def test_texts_without_blanks_are_not_sent_whole(spark, documents, monkeypatch):
    # Made-up texts of one long term each, one of them twice.
    texts = {i: f"{i % 19}-" + "漢字" * 2000 for i in range(20)} | {20: "a b a " + "x" * 64, 21: "y" * 65 + " a", 22: None}
    sent, broadcast = [], SparkContext.broadcast

    def watched(context, value):
        sent.append(sum(len(t.as_py()) for t in value[0]) if isinstance(value[0], pa.Array) else 0)
        return broadcast(context, value)

    monkeypatch.setattr(SparkContext, "broadcast", watched)
    docs = with_rows(documents(texts).select("doc_id", "text"))
    values = count_terms(docs, split_terms).selectExpr("term", "n", "double(octet_length(term)) AS size", "double(n) AS seen")
    for share in (1e-6, 0.1):
        found = {r.doc_id: (r.n_terms, r["size"], r.seen) for r in sum_terms(docs, split_terms, values, ["size", "seen"], share).collect()}
        want = {i: (1, len(texts[i].encode()), 2 if i in (0, 19) else 1) for i in range(20)}
        assert found == want | {20: (4, 67, 8), 21: (2, 66, 4), 22: (0, 0, 0)}
    assert 0 < max(sent) <= 64 * 23
