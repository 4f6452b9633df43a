"""Hierarchical empirical Bayes quality scoring that combines document, section and host evidence.

The proportion of high-quality documents varies between hosts, and between the sections (path prefixes) of a host. These
variances are estimated from the corpus by the method of moments, as in hierarchical credibility (Jewell, 1975). They
set the prior strengths: how many documents a section needs to outweigh its host, and a host to outweigh the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.llm.quality_model import QualityModel, train_quality_model
from cabtally.llm.tables import read_documents, read_labels, read_pages
from cabtally.llm.web import pages_to_documents
from cabtally.operators.joins import Lookup
from cabtally.sources.scratch import materialize

# Bounds on prior strength, in documents. The upper bound applies when groups differ no more than expected by chance.
WEAKEST_PRIOR, STRONGEST_PRIOR = 1.0, 1e6

# Keep priors at least this far from 0 and 1, so that a document's own evidence can always affect its score.
MIN_PROBABILITY = 1e-3


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each document (`doc_id`, `host`, `section`, `text`) from its full text and its section and host priors.

    Returns one row per input row: `doc_id`, `host`, `section`, the classifier's `text_score`, `host_posterior` and
    `section_posterior` (proportions of high-quality documents), the combined `quality_score`, and `kept` (whether that
    score is at least `threshold`).

    Null texts and texts without words score near 0. Null hosts form one group, as do the null sections of a host.
    Duplicate rows and rows with a null id count as separate documents. Empty input returns an empty result. Other
    columns are ignored, regardless of their names.
    """
    evidence = documents.select(
        "doc_id", "host", "section", model.log_odds("text").alias("log_odds")
    )
    scored = pool_evidence(materialize(evidence), model.prior_log_odds)
    return scored.withColumn("kept", F.col("quality_score") >= threshold)


def pool_evidence(evidence: DataFrame, prior_log_odds: float) -> DataFrame:
    """Rescore documents given `log_odds` from any classifier that used the same `prior_log_odds` for all of them.

    That prior is replaced by a leave-one-out estimate from the document's section and host, to avoid double counting.
    All statistics are sums, so they are partially aggregated before the shuffle regardless of host size.
    """
    rows = evidence.select(
        "*",
        F.struct("host").alias("site"),
        F.struct("section").alias("part"),
        _sigmoid(F.col("log_odds")).alias("text_score"),
    )
    sections = materialize(
        rows.groupBy("site", "part").agg(
            F.count("*").alias("size"),
            F.avg("text_score").alias("mean"),
            F.var_pop("text_score").alias("variance"),
        )
    )
    within_variance = sections.agg(
        F.expr("try_divide(sum(size * variance), sum(size - 1))")
    ).first()[0]
    if within_variance is None:
        within_variance = sections.agg(F.var_pop("mean")).first()[0] or 0.0
    section_strength = _prior_strength(sections, ["site"], within_variance)

    # A section contributes an effective sample size of at most `section_strength` to its host, however large it is.
    sections = sections.withColumn("worth", _effective_sample_size(section_strength))
    hosts = sections.groupBy("site").agg(
        F.sum("worth").alias("size"), F.expr("sum(worth * mean)").alias("total")
    )
    hosts = Lookup.of(hosts.withColumn("mean", F.expr("total / size")))
    host_strength = _prior_strength(hosts.table, [], within_variance)
    host_ess = _effective_sample_size(host_strength)
    corpus_mean = (
        hosts.table.agg(
            F.try_divide(F.sum(host_ess * F.col("mean")), F.sum(host_ess))
        ).first()[0]
        or 0.0
    )

    pooled_hosts = hosts.select(
        "site",
        (F.col("total") + host_strength * corpus_mean).alias("host_total"),
        (F.col("size") + host_strength).alias("host_size"),
    )
    leave_one_out_mean = F.expr("(host_total - worth * mean) / (host_size - worth)")
    pooled_sections = pooled_hosts.join_to(sections, ["site"]).select(
        "site",
        "part",
        F.expr("host_total / host_size").alias("host_posterior"),
        (F.expr("size * mean") + section_strength * leave_one_out_mean).alias("total"),
        (F.col("size") + section_strength).alias("size"),
    )
    prior = F.expr(
        f"least(greatest((total - text_score) / (size - 1), {MIN_PROBABILITY}), {1 - MIN_PROBABILITY})"
    )
    return (
        Lookup.of(pooled_sections)
        .join_to(rows, ["site", "part"])
        .select(
            "doc_id",
            "host",
            "section",
            "text_score",
            "host_posterior",
            F.expr("total / size").alias("section_posterior"),
            _sigmoid(
                F.col("log_odds") - prior_log_odds + F.log(prior / (1 - prior))
            ).alias("quality_score"),
        )
    )


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _effective_sample_size(strength: float) -> Column:
    return F.col("size") * strength / (F.col("size") + strength)


def _prior_strength(
    groups: DataFrame, parent_keys: list[str], within_variance: float
) -> float:
    """Estimate the ratio of within-group to between-group variance for groups (`size`, `mean`) sharing a parent."""
    parent_stats = groups.groupBy(*parent_keys).agg(
        F.expr("sum(size * mean * mean) - pow(sum(size * mean), 2) / sum(size)").alias(
            "spread"
        ),
        F.expr("count(*) - 1").alias("freedom"),
        F.expr("sum(size) - sum(pow(size, 2)) / sum(size)").alias("scale"),
    )
    sum_squares, dof, scale = (
        parent_stats.where("freedom > 0")
        .groupBy()
        .sum("spread", "freedom", "scale")
        .first()
    )
    if not dof or sum_squares <= within_variance * dof:
        return STRONGEST_PRIOR
    return min(
        max(
            within_variance * scale / (sum_squares - within_variance * dof),
            WEAKEST_PRIOR,
        ),
        STRONGEST_PRIOR,
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document, using source as the host and language as the section because documents have no URL."""
    documents = read_documents(spark, sf_dir)
    model = train_quality_model(documents, read_labels(spark, sf_dir))
    return score_quality(
        documents.selectExpr("doc_id", "source AS host", "lang AS section", "text"),
        model,
    )


def page_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every crawled page with a model trained on labelled documents, pooling by host and top-level directory."""
    model = train_quality_model(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    )
    return score_quality(
        pages_to_documents(read_pages(spark, sf_dir)), model
    ).withColumnRenamed("doc_id", "page_id")
