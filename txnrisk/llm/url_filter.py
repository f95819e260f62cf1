"""URL allowlist and blocklist filtering by host and path, without joining pages to rules.

Each URL expands to a few candidate keys, each a host suffix followed by a path prefix. A Bloom filter cascade built on
all keys in the corpus identifies exactly which keys are rules. A second, built on the rules, identifies block rules.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.bloom import build_cascade
from txnrisk.llm.documents import lower_ascii, with_fields
from txnrisk.llm.text import to_list_array, group_offsets, sum_by_group

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "verdict string, host string, path string"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add each `url`'s `host` and `path`, the longest matching `rule`, and that rule's `verdict` or the default.

    The host follows the first `://`, with A-Z lowercased; the path excludes any query or fragment. A null URL or one
    without `://` has an empty host and path, and matches no rule.

    `rules` follows `RULES_SCHEMA`. A rule matches its host and all subdomains if its path is a prefix of the URL's
    path; a null path matches any path. Rules with no host, a path missing its leading slash, or an unknown verdict are
    ignored. Block takes precedence between rules of equal length. Duplicate pages and all other columns are preserved.
    """
    rules = rules.select(
        "verdict",
        lower_ascii("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & F.col("host").rlike("^[^/]+$")
        & F.col("path").rlike("^(/|$)")
    )
    rules = rules.filter(is_valid).withColumn("key", F.concat("host", "path"))

    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    pages = pages.withColumns({"host": lower_ascii(host), "path": path})
    candidate_keys = _build_candidate_keys(rules)
    rule_cascade = build_cascade(
        rules.select("key"), pages.select(F.explode(candidate_keys).alias("key"))
    )
    block_cascade = build_cascade(
        rules.filter(F.col("verdict") == BLOCK).select("key"), rules.select("key")
    )

    @F.arrow_udf("array<struct<length int, blocks boolean, rule string>>")
    def find_matching_rules(candidates: pa.Array) -> pa.Array:
        is_rule = rule_cascade.contains(candidates.flatten())
        matches = candidates.flatten().filter(is_rule)
        fields = {
            "length": pc.utf8_length(matches),
            "blocks": block_cascade.contains(matches),
            "rule": matches,
        }
        match_counts = sum_by_group(
            is_rule, group_offsets(pc.list_value_length(candidates).to_numpy())
        )
        return to_list_array(pa.record_batch(fields).to_struct_array(), match_counts)

    def resolve_verdict(best_match: Column) -> dict[str, Column]:
        verdict = F.when(best_match["blocks"], BLOCK).when(~best_match["blocks"], ALLOW)
        return {"rule": best_match["rule"], "verdict": verdict.otherwise(default)}

    return with_fields(
        pages, F.array_max(find_matching_rules(candidate_keys)), resolve_verdict
    )


def _build_candidate_keys(rules: DataFrame) -> Column:
    """Build a URL's keys for each (host label count, path length) pair in the rules. No other key can match."""
    key_lengths = (
        rules.select(F.size(F.split("host", r"\.")), F.length("path"))
        .distinct()
        .toArrow()
    )
    label_counts, path_lengths = (
        F.lit(column.to_numpy()) for column in key_lengths.columns
    )

    def build_key(label_count: Column, path_length: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -label_count
        )
        return F.concat(host_suffix, F.left("path", path_length))

    return F.array_distinct(F.zip_with(label_counts, path_lengths, build_key))
