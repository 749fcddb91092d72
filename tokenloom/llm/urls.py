"""Classify URLs with host and path rules, falling back to a weighted vocabulary when no rule matches."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenloom.llm.tasks import (
    apply_to_texts,
    arrow_schema,
    sanitize_text,
    unique_column_name,
    with_struct_fields,
)
from tokenloom.llm.url_terms import UrlVocabulary
from tokenloom.operators.joins import lookup_join
from tokenloom.sources.tables import create_literal_df

ALLOW, BLOCK = "allow", "block"

_HITS_SCHEMA = "rejected boolean, strict_hits array<string>, soft_hits array<string>, soft_weight double"


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    rules: DataFrame | Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Add a ``verdict`` (``allow`` or ``block``) for each ``url``, along with columns that explain it.

    ``host`` runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased, and ``path``
    continues up to ``?`` or ``#``. ``rule`` is the host and path of the longest matching rule; block rules win ties.
    Rules may be a DataFrame of any size with the columns of ``UrlRule``, where a null path is treated as empty and a
    null host never matches. If no rule matches, the vocabulary determines the verdict. Terms are matched against the
    percent-decoded, lowercased host, path, query and fragment. A term must be delimited by non-letters or by other
    terms, as in ``freebets``. ``strict_hits`` and ``soft_hits`` list the distinct matched terms, and ``soft_weight``
    sums the soft term weights, counting each in the highest-weighted URL part where it occurs.

    Every row, including duplicates, is classified independently with no URL length limit. Empty input returns no rows.
    A null URL, or one without ``://``, has an empty host and path and is searched as a path; null and empty URLs are
    allowed. The added columns overwrite existing columns of the same name; all other columns are preserved.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = create_literal_df(
            spark,
            [rule._asdict() for rule in rules],
            "verdict string, host string, path string",
        )
    host, path = (
        F.regexp_extract(sanitize_text("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    url_parts = F.translate(host, ascii_uppercase, ascii_lowercase).alias(
        "host"
    ), path.alias("path")
    with_rules = _with_longest_rule(
        pages.select(F.struct("*").alias("page"), "url", *url_parts), rules
    )

    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)
    hit_type = pa.struct(arrow_schema(_HITS_SCHEMA))

    def match_terms(urls: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_vocabulary.value.judge, urls.to_pylist()), hit_type
        )

    with_hits = with_struct_fields(
        with_rules, apply_to_texts(spark, match_terms, _HITS_SCHEMA, "url")
    )
    result_name = unique_column_name(pages, "grounds")
    verdict = F.coalesce(
        "longest.verdict", F.when(F.col("rejected"), BLOCK).otherwise(ALLOW)
    ).alias("verdict")
    result_struct = F.struct(
        "host",
        "path",
        "longest.rule",
        verdict,
        "strict_hits",
        "soft_hits",
        "soft_weight",
    )
    return with_struct_fields(
        with_hits.select("page.*", result_struct.alias(result_name)), F.col(result_name)
    ).drop(result_name)


def _with_longest_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching rule, using one host suffix join per distinct rule label count, with no row fan-out."""
    rules = rules.selectExpr(
        "verdict", "host AS domain", "coalesce(path, '') AS prefix"
    ).where("domain IS NOT NULL")
    rules = rules.withColumn("n_labels", F.size(F.split("domain", r"\.")))
    invalid_verdict_expr = F.when(
        ~F.coalesce(F.col("verdict").isin(ALLOW, BLOCK), F.lit(False)),
        F.array("verdict"),
    )
    label_counts, invalid_verdict = rules.agg(
        F.collect_set("n_labels"), F.max(invalid_verdict_expr)
    ).first()
    if invalid_verdict:
        raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {invalid_verdict[0]}")

    rule = F.concat("domain", "prefix")
    rule_struct = F.struct(
        F.length(rule).alias("length"), "verdict", rule.alias("rule"), "prefix"
    )
    df = df.withColumn(
        "longest", F.lit(None).cast(rules.select(rule_struct).schema[0].dataType)
    )
    for n_labels in sorted(label_counts):
        domain_rules = (
            rules.where(F.col("n_labels") == n_labels)
            .groupBy("domain")
            .agg(F.collect_set(rule_struct).alias("entries"))
        )
        with_domain = df.withColumn("domain", F.substring_index("host", ".", -n_labels))
        matching_rules = F.filter(
            "entries", lambda candidate: F.col("path").startswith(candidate.prefix)
        )
        df = lookup_join(
            with_domain, domain_rules, ["domain"], salt_by=["url"], how="left"
        )
        df = df.withColumn(
            "longest", F.greatest("longest", F.array_max(matching_rules))
        ).drop("domain", "entries")
    return df
