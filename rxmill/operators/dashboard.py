"""Tables for the five dashboard pages, precomputed for every slicer combination.

A selection is a year, a region and a drug, any of which may be null for "all". Rendering a page is
then a lookup, regardless of the size of the fact table:

* National overview: ``filter_cards``, ``get_slicer_breakdown`` by year and ``build_monthly_chart``.
* Drugs: ``get_slicer_breakdown`` by drug, for top-N lists, shares and efficiency classes.
* Regions: ``get_slicer_breakdown`` by region, for growth and the premium over the cheapest.
* Trends: ``build_monthly_chart``, each drug's ``cpi_lift``, and drill-down through successive
  ``get_slicer_breakdown`` calls.
* Forecast: the ``forecast_*`` and ``*_outlook`` cards, alongside the monthly tables with forecast
  intervals from ``forecast_reports``.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmill.functions.months import index_to_label, month_index, extract_year
from rxmill.functions.ratios import percent, percent_change, safe_ratio, unit_cost
from rxmill.operators import comparisons, forecast_reports, ranking, totals
from rxmill.operators.time_measures import pct_changes_from_base, with_base_period
from rxmill.schemas import MONEY, SUBSTANCE, TEXT
from rxmill.sources.scratch import materialize_lookup

SLICERS = ("year", "region_name", SUBSTANCE)
ROLLING_MONTHS = 3

_SERIES_KEY = ("region_name", SUBSTANCE)
_PRICE_COLUMNS = ("priced_facts", "price_total")
_SUM_COLUMNS = ("items", "nic", *_PRICE_COLUMNS)
_ROLLING_AVG_COLUMN = f"items_{ROLLING_MONTHS}m_avg"


def regional_trends(
    facts: DataFrame, dates: DataFrame, regions: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Return one row per region and drug (null for all drugs) with totals and a ``years`` array.

    Each year nests a ``months`` array, so series length is bounded by the calendar rather than by
    data volume. The facts are shuffled once, by region; all later steps are partition-local.
    """
    calendar = dates.withColumn("index", month_index(F.col("year_month")))
    exploded_facts = (
        facts.join(calendar, "date_id")
        .join(drugs, "drug_id", "semi")
        .repartition("region_id")
        .withColumn("priced_facts", (F.col("items") != 0).cast("long"))
        .withColumn("price_total", F.try_divide(F.col("nic").cast("double"), "items"))
        .withColumn("drug_id", F.explode(F.array("drug_id", F.lit(None))))
    )
    series = _collect_series(exploded_facts, "region_id", "drug_id")
    with_names = series.join(regions, "region_id").join(drugs, "drug_id", "left")
    return with_names.select(*_SERIES_KEY, *_SUM_COLUMNS, "years")


def national_trends(regional: DataFrame) -> DataFrame:
    """Roll up the partial sums from ``regional_trends`` into national rows with the same schema."""
    years = regional.select(SUBSTANCE, F.inline("years"))
    months = years.select("*", F.posexplode("months").alias("place", "month"))
    yearly_price_cols = (
        F.when(F.col("place") == 0, F.col(name)).alias(name) for name in _PRICE_COLUMNS
    )
    series = _collect_series(
        months.select(SUBSTANCE, "year", "month.*", *yearly_price_cols), SUBSTANCE
    )
    return series.withColumn("region_name", F.lit(None).cast(TEXT)).select(
        regional.columns
    )


def build_monthly_chart(
    trends: DataFrame,
    year: int | None = None,
    region: str | None = None,
    drug: str | None = None,
) -> DataFrame:
    """Return a selection's monthly totals, change and rolling mean; windows cross year boundaries."""
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy("index")
    rolling_window = series_window.rangeBetween(1 - ROLLING_MONTHS, 0)
    series = trends.filter(
        _matches_slicers(region_name=region, bnf_chemical_substance=drug)
    )
    months = series.select(*_SERIES_KEY, F.inline(F.flatten("years.months")))
    label = index_to_label(F.col("index"))
    chart = with_base_period(months, series_window.rangeBetween(-1, -1)).select(
        extract_year(label).alias("year"),
        label.alias("year_month"),
        *totals.summary_columns(),
        *pct_changes_from_base("mom_pct"),
        safe_ratio(
            F.sum("items").over(rolling_window), F.count("*").over(rolling_window)
        )
        .rounded(2)
        .alias(_ROLLING_AVG_COLUMN),
    )
    return chart.filter(
        F.lit(True) if year is None else _matches_slicers(year=year)
    ).orderBy("year_month")


def build_overview(trends: DataFrame, base_year: int, target_year: int) -> DataFrame:
    """Return one row per selection, using only its own series so that no shuffle is needed.

    The current year is the selected year, or the latest year with facts if all years are selected.
    """
    year = F.col("year")
    current = F.col("current")
    selected_months = F.col("chosen")
    year_options = F.array_append("years.year", F.lit(None).cast("int"))
    latest_index = F.element_at(current["months"], -1)["index"]
    recent_months = [
        _find_period("months", "index", latest_index - lag)
        for lag in range(ROLLING_MONTHS)
    ]
    return (
        trends.withColumn("first", _year_totals_or_zero(base_year))
        .withColumn("last", _year_totals_or_zero(target_year))
        .withColumn(
            "growth",
            F.struct(*_pct_change_columns(F.col("last"), F.col("first"), "growth_pct")),
        )
        .withColumn("months", F.flatten("years.months"))
        .withColumn("year", F.explode(year_options))
        .withColumn(
            "current",
            _find_period("years", "year", F.coalesce(year, F.array_max("years.year"))),
        )
        .withColumns(
            {
                **{name: F.nvl2(year, current[name], name) for name in _SUM_COLUMNS},
                "chosen": F.nvl2(year, current["months"], "months"),
                "previous": _find_period("years", "year", current["year"] - 1),
                "recent": F.array(*recent_months),
            }
        )
        .select(
            *SLICERS,
            *_SUM_COLUMNS,
            "first",
            "last",
            "growth",
            "recent",
            _build_year_card(current, F.col("previous")).alias("current"),
            _first_month_with_items(F.array_max(selected_months["items"])).alias(
                "peak_month"
            ),
            _first_month_with_items(F.array_min(selected_months["items"])).alias(
                "trough_month"
            ),
        )
    )


def cards(selections: DataFrame, regions: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute the measures for all five pages for each row from ``build_overview``."""
    with_month = selections.withColumn("latest", _build_month_card(F.col("recent")))
    with_comparisons = _with_region_leaders(
        _with_drug_comparisons(with_month), selections
    )
    premium = comparisons.cpi_premium_pct(F.col("cheapest"))
    # Stored forecasts are not split by drug, so they join only to the "all drugs" selections.
    outlooks = forecast_reports.build_outlook_cards(forecasts, regions).withColumn(
        SUBSTANCE, F.lit(None)
    )
    return _join_on_slicers(with_comparisons, outlooks, _SERIES_KEY).select(
        *SLICERS,
        *totals.summary_columns(),
        "current.*",
        "efficiency.*",
        "cpi_lift",
        *(f"{category}_drug" for category in comparisons.drug_leader_scores()),
        "growth.*",
        F.when(F.col("region_name").isNotNull(), premium).alias("cpi_premium_pct"),
        *(f"{category}_region" for category in _region_leader_scores()),
        "latest.*",
        "peak_month",
        "trough_month",
        "outlook.*",
    )


def filter_cards(
    cards_df: DataFrame,
    year: int | None = None,
    region: str | None = None,
    drug: str | None = None,
) -> DataFrame:
    """Return the ``cards`` row for one selection, or no rows if the selection has no facts."""
    return cards_df.filter(
        _matches_slicers(year=year, region_name=region, bnf_chemical_substance=drug)
    )


def get_slicer_breakdown(
    cards_df: DataFrame,
    by: str,
    year: int | None = None,
    region: str | None = None,
    drug: str | None = None,
) -> DataFrame:
    """Return the ``cards`` rows for every value of one of the ``SLICERS``, filtered by the others."""
    other_slicers = {
        name: value for name, value in zip(SLICERS, (year, region, drug)) if name != by
    }
    return cards_df.filter(F.col(by).isNotNull() & _matches_slicers(**other_slicers))


def _matches_slicers(**slicers: int | str | None) -> Column:
    return reduce(
        and_, (F.col(name).eqNullSafe(value) for name, value in slicers.items())
    )


def _collect_series(df: DataFrame, *keys: str) -> DataFrame:
    return (
        df.groupBy(*keys, "year", "index")
        .agg(*_sum_aggregates())
        .groupBy(*keys, "year")
        .agg(
            *_sum_aggregates(), _collect_sorted("index", "items", "nic").alias("months")
        )
        .groupBy(*keys)
        .agg(
            *_sum_aggregates(),
            _collect_sorted("year", *_SUM_COLUMNS, "months").alias("years"),
        )
    )


def _sum_aggregates() -> list[Column]:
    return [
        *totals.sum_aggregates(),
        *(F.sum(name).alias(name) for name in _PRICE_COLUMNS),
    ]


def _collect_sorted(*fields: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields)))


def _find_period(periods_col: str, field: str, value: Column | int) -> Column:
    """Return the first period in the array whose ``field`` equals ``value``, or null if none."""
    return F.get(
        periods_col, F.array_position(F.col(periods_col)[field], value).cast("int") - 1
    )


def _year_totals_or_zero(year: int) -> Column:
    year_totals = _find_period("years", "year", year)
    return F.struct(
        *(totals.or_zero(year_totals[name]).alias(name) for name in ("items", "nic"))
    )


def _first_month_with_items(items: Column) -> Column:
    return index_to_label(_find_period("chosen", "items", items)["index"])


def _pct_change_columns(new: Column, old: Column, suffix: str) -> list[Column]:
    return [
        percent_change(new[measure], old[measure]).rounded(1).alias(f"{label}_{suffix}")
        for measure, label in (("items", "items"), ("nic", "cost"))
    ]


def _build_year_card(current: Column, previous: Column) -> Column:
    measures = [
        measure.alias(f"{label}_{name}")
        for label, year in (("current", current), ("previous", previous))
        for name, measure in (
            ("items", year["items"]),
            ("cost", year["nic"]),
            ("cpi", unit_cost(year["nic"], year["items"])),
        )
    ]
    current_cpi, previous_cpi = (
        safe_ratio(year["nic"], year["items"]) for year in (current, previous)
    )
    return F.struct(
        current["year"].alias("current_year"),
        *measures,
        *_pct_change_columns(current, previous, "yoy_pct"),
        current_cpi.percent_above(previous_cpi).rounded(1).alias("cpi_yoy_pct"),
    )


def _build_month_card(recent_months: Column) -> Column:
    """Build the latest month's card from consecutive months, newest first and null if missing."""
    items = [recent_months[lag]["items"] for lag in range(ROLLING_MONTHS)]
    month_count = sum(amount.isNotNull().cast("int") for amount in items)
    return F.struct(
        index_to_label(recent_months[0]["index"]).alias("latest_month"),
        *_pct_change_columns(recent_months[0], recent_months[1], "mom_pct"),
        safe_ratio(sum(map(totals.or_zero, items)), month_count)
        .rounded(2)
        .alias(_ROLLING_AVG_COLUMN),
    )


def _with_drug_comparisons(selections: DataFrame) -> DataFrame:
    """Add each drug's shares and the top-ranked drugs within the same year and region."""
    region_year_window = Window.partitionBy("region_name", "year")
    is_single_drug = F.col(SUBSTANCE).isNotNull()
    leaders = {
        f"{category}_drug": ranking.highest(
            F.when(is_single_drug, score), SUBSTANCE
        ).over(region_year_window)
        for category, score in comparisons.drug_leader_scores().items()
    }
    all_drugs = F.max(F.when(~is_single_drug, F.struct(*_SUM_COLUMNS))).over(
        region_year_window
    )
    shares = percent("items", "all_drugs.items"), percent("nic", "all_drugs.nic")
    efficiency = F.struct(
        *comparisons.efficiency(*shares, comparisons.EFFICIENCY_THRESHOLD)
    )
    leader_names = {col_name: leader[SUBSTANCE] for col_name, leader in leaders.items()}
    with_leaders = selections.withColumns(
        {"all_drugs": F.when(is_single_drug, all_drugs), **leader_names}
    )
    return with_leaders.withColumns(
        {"efficiency": efficiency, "cpi_lift": _cpi_lift(F.col("all_drugs"))}
    )


def _cpi_lift(overall: Column) -> Column:
    """Return the mean cost per item of a selection's facts minus that of the rest of ``overall``."""
    total = F.col("price_total")
    count = F.col("priced_facts")
    others_mean = F.try_divide(
        overall["price_total"] - total, overall["priced_facts"] - count
    )
    return (F.try_divide(total, count) - others_mean).cast(MONEY)


def _with_region_leaders(df: DataFrame, selections: DataFrame) -> DataFrame:
    """Add the top-ranked regions for the same year and drug, using an aggregation and a join."""
    leaders = (
        selections.filter(F.col("region_name").isNotNull())
        .groupBy("year", SUBSTANCE)
        .agg(
            comparisons.lowest_cpi_region().alias("cheapest"),
            *(
                ranking.highest(score, "region_name")["region_name"].alias(
                    f"{category}_region"
                )
                for category, score in _region_leader_scores().items()
            ),
        )
    )
    return _join_on_slicers(
        df, materialize_lookup(leaders, "region-leaders"), ("year", SUBSTANCE)
    )


def _region_leader_scores() -> dict[str, Column]:
    return comparisons.region_leader_scores(
        F.col("items"), F.col("first.items"), F.col("last.items")
    )


def _join_on_slicers(
    left: DataFrame, right: DataFrame, slicers: tuple[str, ...]
) -> DataFrame:
    """Left join on the slicer columns with null-safe equality, since null means "all"."""
    renamed = right.withColumnsRenamed({name: f"other_{name}" for name in slicers})
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"other_{name}")) for name in slicers
    ]
    return left.join(renamed, join_conditions, "left").drop(
        *(f"other_{name}" for name in slicers)
    )
