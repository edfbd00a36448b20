"""Fuzzy matching of misspelled streets to sites. The dashboard requires an exact match, so it omits their readings."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    greatest,
    left,
    length,
    lit,
    lower,
    overlay,
    posexplode,
    regexp_replace,
    sequence,
    struct,
    substring,
    transform,
    translate,
    trim,
    when,
)

from crosswind.sources.scratch import materialize

_VariantGenerator = Callable[[Column], Column]

# Ordered from highest to lowest confidence.
_MATCH_TYPES = (
    "case_or_padding",
    "one_character",
    "swapped_characters",
    "added_suffix",
    "other_number",
)


def suggest_sites(coverage: DataFrame) -> DataFrame:
    """Suggest the best site and ``match`` type for each unlisted street in a :func:`compute_site_coverage` report.

    After lowercasing and trimming, a street matches a site if it is identical or differs by one insertion, deletion,
    substitution, adjacent transposition or added underscore suffix. If only digits differ, the match is
    ``other_number``, which is more likely a new site than a typo. Ties are broken by code point order. Deletion
    variants and prefixes serve as join keys to avoid pairwise comparison. Unmatched streets get nulls.
    """
    normalized = materialize(coverage.withColumn("name", lower(trim("street"))))
    unlisted = normalized.filter(~col("listed"))
    sites = normalized.filter("listed").select(
        col("street").alias("site"), col("name").alias("site_name")
    )

    name = col("name")
    site_name = col("site_name")
    without_digits = [regexp_replace(text, "[0-9]", "") for text in (name, site_name)]
    only_digits_differ = (name != site_name) & (without_digits[0] == without_digits[1])

    def find_candidates(
        street_keys: _VariantGenerator, site_keys: _VariantGenerator, match: Column
    ) -> DataFrame:
        streets = unlisted.select(
            "street", name, posexplode(street_keys(name)).alias("at", "form")
        )
        pairs = streets.join(
            sites.select(
                "*", posexplode(site_keys(site_name)).alias("site_at", "form")
            ),
            "form",
        )
        rank = array_position(
            lit(list(_MATCH_TYPES)),
            when(only_digits_differ, "other_number").otherwise(match),
        )
        return pairs.filter(match.isNotNull()).select(
            "street", struct(rank.alias("rank"), "site").alias("candidate")
        )

    # Names that share a deletion variant are one edit apart only if the deleted positions are equal or adjacent.
    offset = F.abs(col("at") - col("site_at"))
    same_character = substring(name, col("at") + 1, 1) == substring(
        site_name, col("site_at") + 1, 1
    )
    edit_type = when(offset == 0, "one_character").when(
        (offset == 1) & same_character, "swapped_characters"
    )
    candidates = (
        find_candidates(array, array, lit("case_or_padding"))
        .union(find_candidates(_deletion_variants, array, lit("one_character")))
        .union(find_candidates(array, _deletion_variants, lit("one_character")))
        .union(find_candidates(_deletion_variants, _deletion_variants, edit_type))
        .union(find_candidates(_underscore_prefixes, array, lit("added_suffix")))
    )
    best = candidates.groupBy("street").agg(F.min("candidate").alias("best"))
    match = get(lit(list(_MATCH_TYPES)), col("best.rank") - 1).alias("match")
    return unlisted.join(best, "street", "left").select(
        "street", "traffic_rows", "weather_rows", "best.site", match
    )


def _char_positions(name: Column) -> Column:
    return sequence(lit(1), greatest(length(name), lit(1)))


def _deletion_variants(name: Column) -> Column:
    return transform(_char_positions(name), lambda pos: overlay(name, lit(""), pos, 1))


def _underscore_prefixes(name: Column) -> Column:
    underscore_positions = F.filter(
        _char_positions(name), lambda pos: substring(name, pos, 1) == "_"
    )
    return transform(underscore_positions, lambda pos: left(name, pos - 1))


def find_normalization_renames(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Map each unlisted ``old_street`` to the site id (``new_street``) it equals after trimming and lowercasing A-Z."""
    unlisted = (
        readings.select("street")
        .distinct()
        .join(sites, "street", "left_anti")
        .toDF("old_street")
    )
    normalized = translate(
        trim("old_street"), string.ascii_uppercase, string.ascii_lowercase
    )
    site_ids = sites.select(col("street").alias("new_street"))
    return unlisted.withColumn("new_street", normalized).join(
        site_ids, "new_street", "left_semi"
    )
