"""The operators over whole tables: one function per job, ``job(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import language_model, languages, toxicity
from clickmart.llm.decontaminate import contamination
from clickmart.llm.line_dedup import dedup_lines
from clickmart.llm.phrases import collocations
from clickmart.llm.quality import quality_verdicts
from clickmart.llm.secrets import find_secrets
from clickmart.llm.simhash import near_duplicates
from clickmart.llm.source_mix import mix_sources
from clickmart.llm.tokens import tokens_by_line
from clickmart.llm.urls import Rule, host_of, judge_urls, path_of, rule_for, train

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _fold(folds: int) -> Column:
    """A document's fold by the checksum of its id, so that held-out documents stay the same."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document: base limits, then robust outliers."""
    return quality_verdicts(_documents(spark, tables_dir))


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one or nearly do."""
    return dedup_lines(_documents(spark, tables_dir)).select("doc_id", "text", "n_removed", "n_near")


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is taken from benchmark items."""
    return contamination(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    return near_duplicates(_documents(spark, tables_dir), shingle=4, max_distance=4)


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by source weights takes from every document."""
    return mix_sources(_documents(spark, tables_dir))


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document and its spans; one fold in four is held out of training."""
    docs = _documents(spark, tables_dir)
    model = languages.train(docs.where(_fold(4) != 2).select("doc_id", "text", "lang"))
    found = languages.label_languages(docs, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "spans")


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is; one fold in five is held out of training."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(_fold(5) != 0).select("doc_id", "toxic")
    found = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    predicted = (F.col("score") >= 0.5).cast("int")
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", predicted.alias("predicted"))


def language_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every text is, by an n-gram model that one fold in ten is held out of."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    model = language_model.train(docs.where(_fold(10) != 0))
    found = language_model.score_texts(docs, model)
    return found.select(
        "doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of every document and of each of its lines."""
    return tokens_by_line(_documents(spark, tables_dir))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document: counts of the common kinds, their digest, and all spans."""
    found = find_secrets(_documents(spark, tables_dir))
    common = ["assign", "access", "hex"]
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    of = lambda kinds: F.filter("found", lambda x: x["kind"].isin(kinds))
    counts = [F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in common]
    digest = F.sha2(joined(of(common)), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), joined(F.col("found")).alias("spans"))


def urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL; the URLs that rules decide teach the trees the others."""
    urls = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    decided = rule_for(host_of(F.col("url")), path_of(F.col("url")), URL_RULES)["verdict"]
    model = train(urls.select("url", (decided == "block").alias("blocked")))
    return judge_urls(urls, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict")


def phrases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of each language, best first."""
    return collocations(_documents(spark, tables_dir))
