"""Jobs over a corpus folder: each applies one operator to a whole table and reports per row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from civicgrid.llm.centroids import cluster_vectors
from civicgrid.llm.divergence import source_divergence
from civicgrid.llm.maxent_lm import fit_maxent, score_texts
from civicgrid.llm.mixing import mix_sources, word_count
from civicgrid.llm.packing import pack_documents
from civicgrid.llm.sharding import shard_by_size
from civicgrid.llm.shingle_join import shingle_groups
from civicgrid.llm.simhash import near_duplicate_groups
from civicgrid.llm.surrogates import replace_personal_data, session_key
from civicgrid.llm.toxicity import Chain, classify, fit_chain
from civicgrid.session import write_table


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probabilities of all documents by a model that one in seven is held out from."""
    docs = _documents(spark, root).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_texts(docs, fit_maxent(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, by fingerprints of three-word shingles two bits apart."""
    groups = near_duplicate_groups(_documents(spark, root))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, root).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    dealt = shard_by_size(rows, F.col("size"), F.col("text_hash"), ["doc_id"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mixture of sources takes, repeats counted, and into which shards."""
    sizes = write_table(_documents(spark, root).select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    mixed = mix_sources(sizes, F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.size("draws") * F.col("size")).cast("long").alias("taken"), F.col("draws").alias("shards"))


def surrogate_texts(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Every document's text with personal data replaced, and how many places were; ``key`` is the session's by default."""
    return replace_personal_data(_documents(spark, root), key or session_key(spark), count_col="replaced").select("doc_id", "replaced", "text")


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens, a row per piece.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; it defaults to the
    environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(_documents(spark, root), path).drop("ids")


def _toxicity_chain(spark: SparkSession, docs: DataFrame, root: str) -> Chain:
    """A chain over the labels of ``root``: low quality first, as toxic texts are often junk too."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return fit_chain(docs, labels, ["low_quality", "toxic"])


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is of low quality or toxic, and whether it counts as such."""
    docs = _documents(spark, root)
    return classify(docs.select("doc_id", "text"), _toxicity_chain(spark, docs, root)).drop("text")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without the toxic ones, judged by the labels of ``root``."""
    chain = _toxicity_chain(spark, docs, root)
    return classify(docs, chain).where("not is_toxic").select(*docs.columns)


def shingle_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of every document over links between texts that share 85% of their four-word shingles."""
    return shingle_groups(_documents(spark, root))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every vector after ten rounds of k-means from eight drawn centroids."""
    return cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet")).withColumnRenamed("id", "vec_id")


def source_divergence_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's word use lies from its language's other sources, and the ten terms that set it apart most."""
    pairs, terms = source_divergence(_documents(spark, root))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", rank.alias("rank")]
    by_pair = pairs.withColumn("part", F.lit("pair")).withColumnRenamed("peer", "item").select(*columns)
    by_term = terms.where("p > q").withColumn("part", F.lit("term")).withColumnRenamed("term", "item").select(*columns).where("rank <= 10")
    return by_pair.unionByName(by_term)


SOURCE_DIVERGENCE_AUDIT_SQL = """
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
tokens AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
),
kept AS (SELECT lang, term, count(*) AS n FROM tokens GROUP BY lang, term HAVING count(DISTINCT doc) >= 10),
langs AS (SELECT lang, count(*)::HUGEINT AS v, sum(n)::HUGEINT AS total FROM kept GROUP BY lang),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM tokens SEMI JOIN kept USING (lang, term) GROUP BY ALL),
cells AS (
    SELECT lang, source, term, coalesce(c.n, 0)::HUGEINT AS n, sum(coalesce(c.n, 0)) OVER (PARTITION BY lang, source) AS total
    FROM sources JOIN kept USING (lang) LEFT JOIN counts c USING (lang, source, term)
),
shares AS (
    SELECT lang, source, term, c.n, 1 + (1000000000 * (c.n + 2)) // (c.total::HUGEINT + 2 * v) AS p,
           1 + (1000000000 * (k.n + 2)) // (l.total + 2 * v) AS q
    FROM cells c JOIN langs l USING (lang) JOIN kept k USING (lang, term)
),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, sum(((a.p - b.p) * (a.p - b.p)) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q)) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
FROM found
QUALIFY part = 'pair' OR rank <= 10
"""
