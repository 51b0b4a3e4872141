"""The corpus operators applied to whole stored tables.

Every function takes ``(spark, tables_dir)`` and returns one row per input row
unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_pairs import default_ranks, encode_bytes
from tidemark.llm.common import read_corpus
from tidemark.llm.dimension_scan import nearest_neighbours
from tidemark.llm.flat_graph import near_duplicate_vectors
from tidemark.llm.licences import find_licences
from tidemark.llm.mixing import mix_sources
from tidemark.llm.pieces import default_model, encode_texts
from tidemark.llm.runs import periodic_runs
from tidemark.llm.sharding import shard_documents
from tidemark.llm.simhash import simhash_groups
from tidemark.llm.toxicity import held_out, learn_grammar, toxicity
from tidemark.llm.url_filter import Rule, judge_urls
from tidemark.llm.whitening import whiten

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of sources weighted 5, 2, 1 in turn takes from each document."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, weights=(5.0, 2.0, 1.0), most=3.0)
    return mixed.select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "row.source", "copies"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document over three-word shingles, and its group."""
    found = simhash_groups(read_corpus(spark, tables_dir, "documents"), words=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard (of 24, with row counts at most one apart) and slot of each document."""
    placed = shard_documents(read_corpus(spark, tables_dir, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on each page's URL and the rule that gave it."""
    judged = judge_urls(read_corpus(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary pieces of each document, with its two best segmentations and their scores."""
    return encode_texts(read_corpus(spark, tables_dir, "documents"), default_model(), n=2)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled ones that are not held out."""
    docs = read_corpus(spark, tables_dir, "documents")
    grammar = learn_grammar(docs, read_corpus(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), grammar).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of each embedding with others at a cosine of 0.9 or more, and its group."""
    found = near_duplicate_vectors(read_corpus(spark, tables_dir, "embeddings"), radius=0.9)
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every one whose id is divisible by 20; a row each."""
    table = read_corpus(spark, tables_dir, "embeddings")
    found = nearest_neighbours(table, table.where(F.col("vec_id") % 20 == 0), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph of the documents that states a licence, with the licence's family; one row each."""
    return find_licences(read_corpus(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding along the four leading components of all distinct ones; a row per embedding and component."""
    found = whiten(read_corpus(spark, tables_dir, "embeddings"), components=4, scale=256)
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return found.select("*", parts).select(
        F.col("id").alias("vec_id"),
        (F.col("at") + 1).alias("component"),
        F.col("count").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "part.whitened",
        "part.explained",
        F.col("error").alias("identity_error"),
    )


def _most_repeated(a: Column, b: Column) -> Column:
    """Order of runs: most periods first, compared as exact fractions, then by first word and period."""
    x, y = a["length"] * b["period"], b["length"] * a["period"]
    later = F.struct(a["start"], a["period"]) > F.struct(b["start"], b["period"])
    return F.when(x > y, -1).when(x < y, 1).when(later, 1).otherwise(-1)


def run_summary(docs: DataFrame) -> DataFrame:
    """How often each document repeats words over and over: its runs, the one with most periods, and digests.

    One digest covers all runs, the other the words left when each run keeps its first period only.
    """
    most = F.get(F.array_sort("runs", _most_repeated), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), F.array_join(lines, "").alias("lines"), "collapsed")
    return found.select(
        "doc_id",
        "n_runs",
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of byte-level tokens of each document, with digests of their ids and of the text decoded from them."""
    encoded = encode_bytes(read_corpus(spark, tables_dir, "documents"), default_ranks(), columns=("packed", "bytes"))
    return encoded.select(
        "doc_id",
        F.floor(F.octet_length("packed") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
