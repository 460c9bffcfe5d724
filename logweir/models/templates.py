"""Path templates such as '/img/{id}/main.jpg' and '/guide/{slug}', learned from the endpoints.

Numbers, UUIDs and hashes are known by their shape. Slugs look like fixed words, and are known by their
company: where many different names follow the same prefix, that place in the path is a variable. Names that
were never served, such as a scanner's probes, can merge with each other but never absorb a real route.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.frames import filter_not_null
from logweir.functions.http import (
    byte_count,
    error_count,
    request_count,
    strip_query,
    sum_columns,
)
from logweir.sources.scratch import checkpoint

SLUG = "{slug}"

_HEX = "[0-9A-Fa-f]"
_PLACEHOLDER_PATTERNS = {
    "{uuid}": rf"{_HEX}{{8}}(?:-{_HEX}{{4}}){{3}}-{_HEX}{{12}}",
    "{id}": r"\d++",
    "{hash}": rf"(?=[A-Fa-f]*+\d){_HEX}{{6,}}+",
}
_NOT_A_SEPARATOR = r"[^/._;=,-]"
_EXTENSION = r"(?<=.)\.[A-Za-z][A-Za-z0-9]{0,4}\z"

# A name is an established route if it reaches both this count and this share of its context's served requests.
_ESTABLISHED_REQUESTS = 20
_ESTABLISHED_SHARE = 0.01
# If the remaining names together reach this share, the established names are treated as popular slugs.
_LONG_TAIL_SHARE = 0.25
# Sites have many static top-level pages, so the first segment needs this many times the usual number of
# variants, and a name with at least this share of the served requests always stays literal.
_TOP_LEVEL_FACTOR = 10
_TOP_LEVEL_SHARE = 0.001


def mask_identifiers(endpoint: Column) -> Column:
    """Strip the query string and replace each number, UUID or hash between separators with a placeholder."""
    path = strip_query(endpoint)
    for placeholder, pattern in _PLACEHOLDER_PATTERNS.items():
        path = F.regexp_replace(
            path, f"(?<!{_NOT_A_SEPARATOR}){pattern}(?!{_NOT_A_SEPARATOR})", placeholder
        )
    return path


def endpoint_templates(requests: DataFrame, min_variants: int = 8) -> DataFrame:
    """Return each distinct `endpoint` with its `template` and its request, error and byte totals.

    A segment becomes a slug if at least `min_variants` names share its prefix, file extension and path
    depth. Replacing it merges prefixes and can reveal more slugs in later segments, so the step repeats
    until convergence. Inference runs on distinct masked paths rather than individual requests.
    """
    if min_variants < 2:
        raise ValueError("a variable needs at least two variants")
    endpoints = checkpoint(
        filter_not_null(requests, "endpoint")
        .groupBy("endpoint")
        .agg(request_count(), error_count(), byte_count())
        .withColumn("served", F.col("requests") - F.col("errors"))
        .withColumn("shape", mask_identifiers(F.col("endpoint")))
    ).withColumn("path", F.unhex(F.sha2("shape", 256)))
    segments = _explode_segments(
        endpoints.groupBy("path", "shape").agg(*sum_columns("served"))
    )
    while True:
        segments = checkpoint(_with_context_hash(segments))
        slug_names = checkpoint(_variable_names(segments, min_variants))
        if slug_names.isEmpty():
            break
        with_slugs = segments.join(
            slug_names.withColumn("slug", F.lit(SLUG)), ["place", "name"], "left"
        )
        segments = with_slugs.withColumn("name", F.coalesce("slug", "name")).drop(
            "slug", "place"
        )
    sorted_segments = F.sort_array(
        F.collect_list(
            F.struct("position", F.concat("name", "extension").alias("text"))
        )
    )
    templates = checkpoint(
        segments.groupBy("path").agg(
            F.array_join(sorted_segments["text"], "/").alias("template")
        )
    )
    return endpoints.join(templates, "path").select(
        "endpoint", "template", "requests", "errors", "bytes"
    )


def template_traffic(endpoints: DataFrame) -> DataFrame:
    """Aggregate `endpoint_templates` output per template, with its endpoint count and most requested endpoint."""
    top_endpoint = F.min(F.struct(-F.col("requests"), "endpoint"))["endpoint"]
    return endpoints.groupBy("template").agg(
        F.count("*").alias("endpoints"),
        *sum_columns("requests", "errors", "bytes"),
        top_endpoint.alias("example"),
    )


def _explode_segments(masked_paths: DataFrame) -> DataFrame:
    parts = F.col("parts")
    return (
        masked_paths.withColumn("parts", F.split("shape", "/"))
        .withColumn("depth", F.size(parts))
        .select(
            "path", "served", "depth", F.posexplode(parts).alias("position", "segment")
        )
        .withColumn("name", F.regexp_replace("segment", _EXTENSION, ""))
        .withColumn("extension", F.regexp_extract("segment", _EXTENSION, 0))
        .drop("segment")
    )


def _with_context_hash(segments: DataFrame) -> DataFrame:
    """Add `place`, a hash of the segment's context: its prefix, position, extension and path depth."""
    prefix_window = (
        Window.partitionBy("path")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_hash = F.bit_xor(F.xxhash64("position", "name", "extension")).over(
        prefix_window
    )
    return segments.withColumn(
        "place", F.xxhash64(prefix_hash, "position", "depth", "extension")
    )


def _variable_names(segments: DataFrame, min_variants: int) -> DataFrame:
    """Return `place, name` for literal segments with enough siblings to be treated as values of a path variable."""
    is_literal = ~F.col("name").isin("", SLUG, *_PLACEHOLDER_PATTERNS)
    names = checkpoint(
        segments.filter(is_literal)
        .groupBy("place", "position", "name")
        .agg(*sum_columns("served"))
    )
    served = F.col("served")
    total = F.col("place_served")
    is_top_level = F.col("position") <= 1
    required_variants = (
        F.when(is_top_level, _TOP_LEVEL_FACTOR).otherwise(1) * min_variants
    )
    contexts = names.groupBy("place", "position").agg(
        F.count("*").alias("names"), F.sum(served).alias("place_served")
    )
    names = names.join(
        contexts.filter(F.col("names") >= required_variants), ["place", "position"]
    )
    top_level_threshold = F.greatest(_TOP_LEVEL_SHARE * total, F.lit(1))
    nested_threshold = F.greatest(
        _ESTABLISHED_SHARE * total, F.lit(_ESTABLISHED_REQUESTS)
    )
    is_rare = served < F.when(is_top_level, top_level_threshold).otherwise(
        nested_threshold
    )
    tail_stats = (
        names.filter(is_rare)
        .groupBy("place")
        .agg(
            F.count("*").alias("variants"),
            F.count_if(served > 0).alias("served_variants"),
            F.sum(served).alias("tail"),
        )
    )
    has_long_tail = ~is_top_level & (F.col("tail") >= _LONG_TAIL_SHARE * total)
    is_slug = (F.col("served_variants") >= required_variants) & (
        is_rare | has_long_tail
    )
    is_variable = F.when(served == 0, F.col("variants") >= required_variants).otherwise(
        is_slug
    )
    return names.join(tail_stats, "place").filter(is_variable).select("place", "name")
