"""GDP rankings of economies, overall and by region.

``economies`` has a ``dataset_id``, ``row_idx``, ``country`` and ``gdp_usd_billion``; ``members``
has a ``dataset_id``, ``region_name`` and ``country``. They are joined on the exact country name
within each dataset. Either side may have duplicate keys, in which case every matching pair counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_and,
    bool_or,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    explode,
    flatten,
    isnotnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tallymill.functions.numbers import decimal_mean, finite, is_finite, whole_part
from tallymill.operators.ranking import with_group_row_number, top_n_per_group
from tallymill.sources.scratch import materialize

GDP_COLUMN = "gdp_usd_billion"

# Minimum GDP, in billions of USD, for an economy to count as large.
LARGE_ECONOMY_THRESHOLD = 100
# Number of top economies used to represent each region.
REGION_TOP_N = 5

_COUNTRY_KEY = ["dataset_id", "country"]
_REGION_KEY = ["dataset_id", "region_name"]


def large_economies(
    economies: DataFrame, threshold: float = LARGE_ECONOMY_THRESHOLD
) -> DataFrame:
    """Rank each dataset's economies with GDP >= ``threshold``; ``strictly_over`` flags GDP > it."""
    filtered = _filter_by_min_gdp(economies, threshold)
    return with_group_row_number(
        filtered, ["dataset_id"], [desc(GDP_COLUMN), "country", "row_idx"]
    ).select(
        "dataset_id",
        col("rank_no").cast("int"),
        "country",
        GDP_COLUMN,
        (col(GDP_COLUMN) > threshold).alias("strictly_over"),
    )


def region_leaders(
    economies: DataFrame, members: DataFrame, n: int = REGION_TOP_N
) -> DataFrame:
    """Return the top ``n`` economies by GDP in each region, with nulls last.

    Duplicate keys on both sides would cause join fan-out. At most ``n`` rows per key from either
    side can reach the top ``n``, so both sides are capped at ``n`` without changing the result.
    """
    gdp_desc = desc_nulls_last(GDP_COLUMN)
    gdp_values = economies.select(
        *_COUNTRY_KEY, finite(col(GDP_COLUMN)).alias(GDP_COLUMN)
    )
    top_values = top_n_per_group(gdp_values, _COUNTRY_KEY, [gdp_desc], n).drop(
        "rank_no"
    )
    duplicate_index = explode(sequence(lit(1), least("listed", lit(n))))
    joined = (
        _count_memberships(members)
        .join(top_values, _COUNTRY_KEY)
        .select("*", duplicate_index)
    )
    ranked = top_n_per_group(joined, _REGION_KEY, [gdp_desc, "country"], n)
    return ranked.select(*_REGION_KEY, "rank_no", "country", GDP_COLUMN)


def region_averages(
    economies: DataFrame, members: DataFrame, n: int = REGION_TOP_N
) -> DataFrame:
    """Average each region's top ``n`` GDP values, both ignoring nulls and treating them as zero."""
    return (
        region_leaders(economies, members, n)
        .groupBy(*_REGION_KEY)
        .agg(
            count("*").alias("n_used"),
            decimal_mean(col(GDP_COLUMN)).alias("avg_gdp"),
            decimal_mean(coalesce(GDP_COLUMN, lit(0.0))).alias("avg_gdp_null_as_zero"),
        )
    )


def build_combined_report(economies: DataFrame, members: DataFrame) -> DataFrame:
    """Rank the large economies (``over_100``) and the regional averages (``region_top5``).

    The averages follow the pandas approach: missing values are filled with zero, and results are
    rounded half to even. ``economies`` is scanned twice.
    """
    country_rows = _filter_by_min_gdp(economies, LARGE_ECONOMY_THRESHOLD).select(
        "dataset_id", lit("over_100").alias("report"), "country", GDP_COLUMN, "row_idx"
    )
    zero_filled = economies.withColumn(
        GDP_COLUMN, coalesce(finite(col(GDP_COLUMN)), lit(0.0))
    )
    region_rows = (
        region_leaders(zero_filled, members)
        .groupBy(*_REGION_KEY)
        .agg(decimal_mean(col(GDP_COLUMN), bround).alias(GDP_COLUMN))
        .select("dataset_id", lit("region_top5"), "region_name", GDP_COLUMN, lit(0))
    )
    entries = materialize(
        country_rows.withColumnRenamed("country", "entry_name").union(region_rows)
    )
    order_by = [desc(GDP_COLUMN), "entry_name", "row_idx"]
    ranked = with_group_row_number(entries, ["dataset_id", "report"], order_by)
    return ranked.select(
        "dataset_id", "report", col("rank_no").cast("int"), "entry_name", GDP_COLUMN
    )


def build_member_lists(economies: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per region, with a sorted array of its countries and GDP in whole billions.

    Duplicates are pre-aggregated into counts before the join and shuffle. They are expanded only
    in the final array, which must fit in a single row.
    """
    whole_billions = whole_part(col(GDP_COLUMN)).alias("whole_billions")
    value_counts = economies.groupBy(*_COUNTRY_KEY, whole_billions).agg(
        count("*").alias("stored")
    )
    pair_count = (col("listed") * col("stored")).alias("copies")
    entry = struct(struct("country", "whole_billions").alias("member"), pair_count)
    member_arrays = transform(
        sort_array(collect_list(entry)),
        lambda item: array_repeat(item["member"], item["copies"].cast("int")),
    )
    return (
        _count_memberships(members)
        .join(value_counts, _COUNTRY_KEY)
        .groupBy(*_REGION_KEY)
        .agg(
            F.sum(pair_count).alias("n_members"),
            flatten(member_arrays).alias("members"),
        )
    )


def unmatched_names(economies: DataFrame, members: DataFrame) -> DataFrame:
    """Return the country names found in only one table, which the reports' inner joins drop."""
    names = economies.select(*_COUNTRY_KEY, lit(True).alias("is_economy")).union(
        members.select(*_COUNTRY_KEY, lit(False))
    )
    missing_from = (
        when(bool_and("is_economy"), "region_members")
        .when(~bool_or("is_economy"), "gdp_current")
        .alias("missing_from")
    )
    name_counts = names.groupBy(*_COUNTRY_KEY).agg(
        missing_from, count("*").alias("n_rows")
    )
    return name_counts.where(isnotnull("missing_from"))


def _filter_by_min_gdp(economies: DataFrame, threshold: float) -> DataFrame:
    return economies.where((col(GDP_COLUMN) >= threshold) & is_finite(col(GDP_COLUMN)))


def _count_memberships(members: DataFrame) -> DataFrame:
    return members.groupBy(*_REGION_KEY, "country").agg(count("*").alias("listed"))
