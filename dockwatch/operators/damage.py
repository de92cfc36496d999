"""Damage detection: pricing damaged receipts and finding costly incidents.

Plan shape, chosen for a fact table far larger than any lookup:

* The fact filters (transaction type, order marker, look-back) are plain
  column predicates, so they reach the Parquet scan as pushed filters.
* The fact is aggregated to one row per site, order, item, reason and exact
  timestamp *before* any join (partial aggregation runs map-side), so a hot
  item or a repeated scan never travels through the joins row by row.
* Lookups that only multiply rows in the production rule (duplicate sites,
  order headers, product-profile rows, tied latest costs) are reduced to one
  row per key carrying a match count.  Joining those counts gives exactly the
  totals of the fan-out join without materialising the fan-out; the profile
  count itself is a product of small per-table distinct counts
  (``profile_row_counts``).
* Lookups that grow with the data (purchase lines, units of measure, pack
  snapshots) are first semi-joined to the keys of the filtered fact, so a
  24-hour run reads and aggregates only the lookup rows of the items it prices.
* The fiscal calendar is joined last, to the small aggregated result.

Spark chooses broadcast or sort-merge for each join from the measured size
of each side (``spark.sql.autoBroadcastJoinThreshold`` and adaptive
execution), so nothing that grows with the data is broadcast unchecked.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from dockwatch.config import DEDUP, DetectionConfig
from dockwatch.functions.scalars import EXACT_MONEY, date_literal, round_half_away, ts_literal
from dockwatch.schemas import INCIDENT_COLUMNS
from dockwatch.sources.tables import Tables

CALENDAR_FIELDS = ["financial_calendar_reporting_year", "financial_calendar_reporting_period"]
LINE_KEY = ["wh_id", "po_number", "start_tran_date", "start_tran_date_time", "routing_code", "item_number"]
INCIDENT_GROUP = ["wh_id", "po_number", "item_number", "start_tran_date", "start_tran_date_time"]


# --------------------------------------------------------------------------- lookups


def sites_of_type(warehouses: DataFrame, site_type: str) -> DataFrame:
    """Distinct site ids whose warehouse row has the given type (exact match)."""
    return warehouses.where(F.col("type") == site_type).select("wh_id").distinct()


def site_match_counts(warehouses: DataFrame, site_type: str) -> DataFrame:
    """Per site id, how many warehouse rows of the given type it has."""
    return warehouses.where(F.col("type") == site_type).groupBy("wh_id").agg(F.count(F.lit(1)).alias("n_site"))


def reason_match_counts(reasons: DataFrame, reason_type: str) -> DataFrame:
    return (
        reasons.where(F.col("type") == reason_type)
        .groupBy(F.col("reason_id").alias("routing_code"))
        .agg(F.count(F.lit(1)).alias("n_reason"))
    )


def header_match_counts(po_headers: DataFrame, floor) -> DataFrame:
    """Per order number, how many of its headers were ready to reconcile on or after ``floor``."""
    return (
        po_headers.where(F.col("document_ready_to_reconcile_dttm") >= ts_literal(floor))
        .groupBy(F.col("document_number").alias("po_number"))
        .agg(F.count(F.lit(1)).alias("n_header"))
    )


def latest_unit_cost(po_lines: DataFrame) -> DataFrame:
    """Every distinct unit cost at each item's latest order time, ties and nulls kept.

    Two partial aggregations and no self-join: first the distinct costs per
    item and order time, then the latest of those per item.
    """
    per_time = po_lines.groupBy("product_part_number", "document_order_dttm").agg(
        F.collect_set("unit_cost").alias("costs"),
        F.bool_or(F.col("unit_cost").isNull()).alias("has_null"),
    )
    latest = per_time.groupBy("product_part_number").agg(
        F.max_by(F.struct("costs", "has_null"), "document_order_dttm").alias("at_latest"),
        F.max("document_order_dttm").alias("max_date"),
    )
    costs = F.when(
        F.col("at_latest.has_null"),
        F.concat(F.col("at_latest.costs"), F.array(F.lit(None).cast("decimal(18,5)"))),
    ).otherwise(F.col("at_latest.costs"))
    return latest.select(
        "product_part_number",
        F.explode(costs).alias("unit_cost"),
        "max_date",
    )


def latest_cost_multipliers(po_lines: DataFrame) -> DataFrame:
    """Per item: the number of distinct latest costs (a null counts) and the sum of the non-null ones."""
    return latest_unit_cost(po_lines).groupBy("product_part_number").agg(
        F.count(F.lit(1)).alias("n_cost"),
        F.sum("unit_cost").alias("cost_sum"),
    )


def highest_latest_cost(po_lines: DataFrame) -> DataFrame:
    """Per item: the highest non-null cost at its latest order time (null if none there).

    ``max(struct(time, cost))`` orders by time, then by cost with nulls lowest,
    so one partial aggregation finds both.
    """
    return po_lines.groupBy("product_part_number").agg(
        F.max(F.struct("document_order_dttm", "unit_cost")).alias("latest")
    ).select("product_part_number", F.col("latest.unit_cost").alias("unit_cost"), F.col("latest.document_order_dttm").alias("cost_time"))


def pack_quantities(
    item_location_snapshot: DataFrame,
    products: DataFrame,
    item_location_vendor: DataFrame,
    warehouses: DataFrame,
    cfg: DetectionConfig,
) -> DataFrame:
    """Distinct eaches per case, layer and pallet per item from today's enabled vendor rows at FC sites."""
    today = date_literal(cfg.as_of_date)
    snapshot = item_location_snapshot.where(F.col("snapshot_dt") == today)
    known = products.select(F.col("product_part_number").alias("item"))
    fc = sites_of_type(warehouses, cfg.site_type).withColumnRenamed("wh_id", "location")
    enabled = item_location_vendor.where(
        (F.col("snapshot_date") == today)
        & (F.col("product_vendor_location_disabled_flag") == "false")
        & F.col("vendor_product_part_number").isNotNull()
    ).select(
        F.col("product_part_number").alias("item"),
        F.col("location_code").alias("location"),
        F.col("vendor_number").alias("supplier"),
        F.col("snapshot_date").alias("snapshot_dt"),
    )
    paired = (
        snapshot.join(known, "item", "left_semi")
        .join(fc, "location", "left_semi")
        .join(enabled, ["item", "location", "supplier", "snapshot_dt"], "left_semi")
    )
    return paired.select(
        "item",
        round_half_away("quantity_per_cs").alias("eaches_per_case"),
        round_half_away("quantity_per_la").alias("eaches_per_layer"),
        round_half_away("quantity_per_pa").alias("eaches_per_pallet"),
    ).distinct()


PROFILE_COLUMNS = [
    "wh_id",
    "product_key",
    "item_number",
    "length",
    "width",
    "height",
    "product_manufacturer_name",
    "parent_company",
    "product_category_level3",
    "product_merch_classification3",
    "packaging",
    "product_name",
    "uom_weight",
    "product_unit_cost",
    "eaches_per_case",
    "eaches_per_layer",
    "eaches_per_pallet",
]


def product_profile(
    item_uom: DataFrame,
    products: DataFrame,
    product_attributes: DataFrame,
    packs: DataFrame,
    warehouses: DataFrame,
    cfg: DetectionConfig,
) -> DataFrame:
    """Distinct product-profile rows per FC site and item."""
    fc = sites_of_type(warehouses, cfg.site_type)
    uom = item_uom.join(fc, "wh_id", "left_semi")
    attrs = product_attributes.select(
        F.col("partnumber").cast("string").alias("product_part_number"),
        F.col("packagingtype").alias("packaging"),
    )
    joined = (
        uom.join(products, uom["item_number"] == products["product_part_number"])
        .drop(products["product_part_number"])
        .join(attrs, F.col("item_number") == attrs["product_part_number"])
        .join(packs, F.col("item_number") == packs["item"], "left")
    )
    return joined.select(*PROFILE_COLUMNS).distinct()


def profile_match_counts(profile: DataFrame) -> DataFrame:
    return profile.groupBy("wh_id", "item_number").agg(F.count(F.lit(1)).alias("n_profile"))


def _distinct_count(df: DataFrame, keys: list[str], values: list[str], name: str) -> DataFrame:
    """Per key, the number of distinct value tuples (nulls compare equal)."""
    return df.select(*keys, *values).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def profile_row_counts(t: Tables, cfg: DetectionConfig, wanted: DataFrame | None = None) -> DataFrame:
    """Per FC site and item, the number of distinct product-profile rows, without building them.

    A profile row combines one unit-of-measure row of the site and item, the
    item's single product row, one packaging value and one pack-size row (or
    none).  The parts come from independent tables joined on the item, so the
    distinct rows are the product of the distinct parts: distinct dimension
    sets x distinct packaging values x distinct pack sizes (at least one).
    Items without a product or packaging row have no profile.
    """
    fc = sites_of_type(t.warehouses, cfg.site_type)
    uom = t.item_uom.join(fc, "wh_id", "left_semi")
    snapshot = t.item_location_snapshot
    if wanted is not None:
        uom = uom.join(wanted, ["wh_id", "item_number"], "left_semi")
        snapshot = snapshot.join(wanted.select(F.col("item_number").alias("item")).distinct(), "item", "left_semi")
    return _combine_profile_counts(
        _dims_counts(t, uom), _packaging_counts(t.product_attributes), _pack_counts(t, cfg, snapshot)
    )


def profile_for(t: Tables, cfg: DetectionConfig, wanted: DataFrame | None = None) -> DataFrame:
    """Product profile rows, optionally only for the (wh_id, item_number) pairs in ``wanted``.

    Restricting the unit-of-measure and snapshot rows to the wanted pairs
    before the joins keeps the work proportional to the fact rows being
    priced rather than to the whole product master.
    """
    item_uom, snapshot = t.item_uom, t.item_location_snapshot
    if wanted is not None:
        item_uom = item_uom.join(wanted, ["wh_id", "item_number"], "left_semi")
        items = wanted.select(F.col("item_number").alias("item")).distinct()
        snapshot = snapshot.join(items, "item", "left_semi")
    packs = pack_quantities(snapshot, t.products, t.item_location_vendor, t.warehouses, cfg)
    return product_profile(item_uom, t.products, t.product_attributes, packs, t.warehouses, cfg)


def lines_for_items(po_lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Purchase lines of the items that occur in ``facts`` (a semi-join on the item number)."""
    items = facts.select(F.col("item_number").alias("product_part_number")).distinct()
    return po_lines.join(items, "product_part_number", "left_semi")


@dataclass(frozen=True)
class FanOutLookups:
    """The per-key match counts of the faithful rule that do not depend on the run date.

    Pack sizes come from the run date's snapshot and are computed per run;
    everything here can be staged once and reused by many runs (a backfill).
    """

    sites: DataFrame  # wh_id, n_site
    reasons: DataFrame  # routing_code, n_reason
    headers: DataFrame  # po_number, n_header
    costs: DataFrame  # item_number, n_cost, cost_sum
    dims: DataFrame  # wh_id, item_number, n_dims
    packaging: DataFrame  # item_number, n_packaging

    def staged(self) -> "FanOutLookups":
        """The same lookups materialised once in the checkpoint folder.

        Those that grow with the data are joined by merging: a backfill would
        otherwise send them through the driver again for every step.
        """
        stored = {f.name: getattr(self, f.name).checkpoint(eager=True) for f in fields(self)}
        return FanOutLookups(**{k: df if k in ("sites", "reasons") else df.hint("merge") for k, df in stored.items()})


def _dims_counts(t: Tables, uom: DataFrame) -> DataFrame:
    """Per site and item with a product row, the number of distinct dimension sets."""
    known = t.products.select(F.col("product_part_number").alias("item_number"))
    return _distinct_count(uom, ["wh_id", "item_number"], ["length", "width", "height", "uom_weight"], "n_dims").join(
        known, "item_number", "left_semi"
    )


def fan_out_lookups(t: Tables, cfg: DetectionConfig) -> FanOutLookups:
    """The date-independent match counts of the faithful rule, over all items."""
    dims = _dims_counts(t, t.item_uom.join(sites_of_type(t.warehouses, cfg.site_type), "wh_id", "left_semi"))
    return FanOutLookups(
        sites=site_match_counts(t.warehouses, cfg.site_type),
        reasons=reason_match_counts(t.reasons, cfg.reason_type),
        headers=header_match_counts(t.po_headers, cfg.reconcile_floor),
        costs=latest_cost_multipliers(t.po_lines).withColumnRenamed("product_part_number", "item_number"),
        dims=dims,
        packaging=_packaging_counts(t.product_attributes),
    )


def _packaging_counts(product_attributes: DataFrame) -> DataFrame:
    return _distinct_count(
        product_attributes.select(F.col("partnumber").cast("string").alias("item_number"), "packagingtype"),
        ["item_number"],
        ["packagingtype"],
        "n_packaging",
    )


def _pack_counts(t: Tables, cfg: DetectionConfig, snapshot: DataFrame) -> DataFrame:
    return _distinct_count(
        pack_quantities(snapshot, t.products, t.item_location_vendor, t.warehouses, cfg).withColumnRenamed(
            "item", "item_number"
        ),
        ["item_number"],
        ["eaches_per_case", "eaches_per_layer", "eaches_per_pallet"],
        "n_packs",
    )


def _combine_profile_counts(dims: DataFrame, packaging: DataFrame, packs: DataFrame) -> DataFrame:
    return (
        dims.join(packaging, "item_number")
        .join(packs, "item_number", "left")
        .select(
            "wh_id",
            "item_number",
            (F.col("n_dims") * F.col("n_packaging") * F.coalesce(F.col("n_packs"), F.lit(1))).alias("n_profile"),
        )
    )


# --------------------------------------------------------------------------- facts


def damaged_receipts(tran_log: DataFrame, cfg: DetectionConfig, since=None) -> DataFrame:
    """Damaged-receipt transactions on orders carrying the order marker (pushed to the scan)."""
    rows = tran_log.where(
        (F.col("tran_type") == cfg.tran_type) & F.col("control_number").contains(cfg.order_marker)
    )
    if since is not None:
        rows = rows.where(F.col("start_tran_date_time") >= ts_literal(since))
    return rows


def of_counted_orders(rows: DataFrame, t: Tables, cfg: DetectionConfig) -> DataFrame:
    """Transactions at sites, with reasons and on orders that count for damage, each once."""
    reasons = reason_match_counts(t.reasons, cfg.reason_type).select("routing_code")
    orders = header_match_counts(t.po_headers, cfg.reconcile_floor).select(F.col("po_number").alias("control_number"))
    return (
        rows.join(sites_of_type(t.warehouses, cfg.site_type), "wh_id", "left_semi")
        .join(reasons, "routing_code", "left_semi")
        .join(orders, "control_number", "left_semi")
    )


def _fact_groups(tran_log: DataFrame, cfg: DetectionConfig, since) -> DataFrame:
    """The filtered fact summed to line granularity, before any join."""
    return (
        damaged_receipts(tran_log, cfg, since)
        .groupBy(
            "wh_id",
            F.col("control_number").alias("po_number"),
            "start_tran_date",
            "start_tran_date_time",
            "routing_code",
            "item_number",
        )
        .agg(F.sum("tran_qty").alias("qty"))
    )


def with_fiscal_period(df: DataFrame, fiscal_calendar: DataFrame, ts_col: str = "start_tran_date_time") -> DataFrame:
    """Left-join fiscal year and period for the date of ``ts_col`` (null when the calendar lacks it)."""
    cal = fiscal_calendar.select(F.col("common_date_dttm").alias("_cal_date"), *CALENDAR_FIELDS)
    return df.join(cal, F.to_date(F.col(ts_col)) == cal["_cal_date"], "left").drop("_cal_date")


def _faithful_lines_exact(t: Tables, cfg: DetectionConfig, since, lookups: FanOutLookups | None = None) -> DataFrame:
    """Line totals with the fan-out of the production rule; cost kept as an exact decimal."""
    if lookups is None:
        facts = (
            _fact_groups(t.tran_log, cfg, since)
            .join(site_match_counts(t.warehouses, cfg.site_type), "wh_id")
            .join(reason_match_counts(t.reasons, cfg.reason_type), "routing_code")
            .join(header_match_counts(t.po_headers, cfg.reconcile_floor), "po_number")
        )
        # A windowed run prices few items: restrict the growing lookups to them first.
        wanted = facts.select("wh_id", "item_number").distinct() if since is not None else None
        po_lines = lines_for_items(t.po_lines, facts) if since is not None else t.po_lines
        profiles = profile_row_counts(t, cfg, wanted)
        costs = latest_cost_multipliers(po_lines).withColumnRenamed("product_part_number", "item_number")
    else:
        facts = (
            _fact_groups(t.tran_log, cfg, since)
            .join(lookups.sites, "wh_id")
            .join(lookups.reasons, "routing_code")
            .join(lookups.headers, "po_number")
        )
        items = facts.select(F.col("item_number").alias("item")).distinct()
        packs = _pack_counts(t, cfg, t.item_location_snapshot.join(items, "item", "left_semi"))
        profiles = _combine_profile_counts(lookups.dims, lookups.packaging, packs.hint("merge")).hint("merge")
        costs = lookups.costs
    priced = facts.join(profiles, ["wh_id", "item_number"], "left").join(costs, "item_number", "left")
    fan_out = F.col("n_site") * F.col("n_reason") * F.col("n_header") * F.coalesce(F.col("n_profile"), F.lit(1))
    return priced.select(
        *LINE_KEY,
        (F.col("qty") * fan_out * F.coalesce(F.col("n_cost"), F.lit(1))).alias("total_units"),
        (F.col("qty") * fan_out * F.col("cost_sum")).cast(EXACT_MONEY).alias("damage_cost"),
    )


def _dedup_lines_exact(t: Tables, cfg: DetectionConfig, since) -> DataFrame:
    """Line totals counting each transaction once; highest tied latest cost."""
    facts = (
        _fact_groups(t.tran_log, cfg, since)
        .join(sites_of_type(t.warehouses, cfg.site_type), "wh_id", "left_semi")
        .join(reason_match_counts(t.reasons, cfg.reason_type).select("routing_code"), "routing_code", "left_semi")
        .join(header_match_counts(t.po_headers, cfg.reconcile_floor).select("po_number"), "po_number", "left_semi")
    )
    po_lines = lines_for_items(t.po_lines, facts) if since is not None else t.po_lines
    cost = highest_latest_cost(po_lines).select(
        F.col("product_part_number").alias("item_number"), "unit_cost"
    )
    return facts.join(cost, "item_number", "left").select(
        *LINE_KEY,
        F.col("qty").alias("total_units"),
        (F.col("qty") * F.col("unit_cost")).cast(EXACT_MONEY).alias("damage_cost"),
    )


def damage_lines_exact(t: Tables, cfg: DetectionConfig, since=None, lookups: FanOutLookups | None = None) -> DataFrame:
    if cfg.mode == DEDUP:
        return _dedup_lines_exact(t, cfg, since)
    return _faithful_lines_exact(t, cfg, since, lookups)


def damage_lines(t: Tables, cfg: DetectionConfig, since=None) -> DataFrame:
    """Units and cost per site, order, item, timestamp and reason, with fiscal fields."""
    lines = damage_lines_exact(t, cfg, since)
    return with_fiscal_period(lines, t.fiscal_calendar).select(
        "wh_id",
        "po_number",
        *CALENDAR_FIELDS,
        "start_tran_date",
        "start_tran_date_time",
        "routing_code",
        "item_number",
        "total_units",
        F.col("damage_cost").cast(DoubleType()).alias("damage_cost"),
    )


def incident_candidates(t: Tables, cfg: DetectionConfig, since=None, lookups: FanOutLookups | None = None) -> DataFrame:
    """Lines merged over reasons per site, order, item and exact timestamp (threshold not applied).

    The fiscal fields depend only on the timestamp, so grouping without them
    and joining the calendar afterwards gives the same groups on fewer rows.
    """
    lines = damage_lines_exact(t, cfg, since, lookups)
    merged = lines.groupBy(*INCIDENT_GROUP).agg(
        F.sum("total_units").alias("total_units"),
        F.sum("damage_cost").alias("total_damage_cost"),
    )
    return merged


def _finish_incidents(merged: DataFrame, t: Tables) -> DataFrame:
    return with_fiscal_period(merged, t.fiscal_calendar).select(
        *[F.col(c) for c in INCIDENT_COLUMNS[:-1]],
        F.col("total_damage_cost").cast(DoubleType()).alias("total_damage_cost"),
    )


def damage_incidents(t: Tables, cfg: DetectionConfig, lookups: FanOutLookups | None = None) -> DataFrame:
    """Incidents in the look-back window whose cost is strictly above the threshold.

    The look-back has a lower bound only: rows dated after ``as_of`` count.
    ``lookups`` (faithful mode) reuses match counts staged by an earlier call.
    """
    merged = incident_candidates(t, cfg, since=cfg.since, lookups=lookups)
    above = merged.where(F.col("total_damage_cost") > F.lit(cfg.threshold).cast(EXACT_MONEY))
    return _finish_incidents(above, t)


def damage_incidents_dedup(t: Tables, cfg: DetectionConfig) -> DataFrame:
    return damage_incidents(t, cfg.with_(mode=DEDUP))


def active_deals(deals: DataFrame, as_of) -> DataFrame:
    """Accepted rebate deals in force on ``as_of``'s date (start <= day < end)."""
    day = date_literal(as_of.date() if hasattr(as_of, "date") else as_of)
    return deals.where(
        (F.col("dh_deal_start_date") <= day) & (F.col("dh_deal_end_date") > day) & (F.col("dh_deal_status") == "ACCEPTED")
    )


def active_rebate_vendors(deals: DataFrame, as_of) -> DataFrame:
    """Supplier sites with an accepted rebate deal in force on ``as_of``'s date."""
    return active_deals(deals, as_of).select("supplier_site_number").distinct()


ACTIVE_REBATE_VENDORS_SQL = """
SELECT DISTINCT supplier_site_number FROM deals
WHERE dh_deal_start_date <= DATE '2025-07-01' AND dh_deal_end_date > DATE '2025-07-01' AND dh_deal_status = 'ACCEPTED'
"""


# --------------------------------------------------------------------------- labels

# Labels of the legacy damage codes 11 to 17, used for transactions dated
# before the reason table took over (see DetectionConfig.legacy_cutover).
LEGACY_DAMAGE_LABELS = {
    "11": "Arrived Wet-unsaleable *",
    "12": "Infested/Pests *",
    "13": "DMG TRL/SKID",
    "14": "REWORK REQD",
    "15": "MISS/INCOMP",
    "16": "RIP/TEAR/DENT",
    "17": "EXPIRY/DATE",
}


def damage_type(routing_code: F.Column, start_date: F.Column, description: F.Column, cutover) -> F.Column:
    legacy = F.create_map(*[F.lit(x) for pair in LEGACY_DAMAGE_LABELS.items() for x in pair])
    label = F.when((start_date < date_literal(cutover)) & routing_code.isin(list(LEGACY_DAMAGE_LABELS)), legacy[routing_code])
    return label.otherwise(description)


def damage_type_recode(tran_log: DataFrame, reasons: DataFrame, cfg: DetectionConfig) -> DataFrame:
    """Damage type of each damaged-receipt transaction."""
    rows = tran_log.where(F.col("tran_type") == cfg.tran_type)
    desc = reasons.select(F.col("reason_id").alias("routing_code"), "description")
    joined = rows.join(desc, "routing_code", "left")
    return joined.select(
        "tran_id",
        "load_ts",
        "routing_code",
        "start_tran_date",
        damage_type(F.col("routing_code"), F.col("start_tran_date"), F.col("description"), cfg.legacy_cutover).alias(
            "damage_type"
        ),
    )


# --------------------------------------------------------------------------- jobs


def latest_unit_cost_job(spark, base_dir: str) -> DataFrame:
    return latest_unit_cost(Tables(spark, base_dir).po_lines)


def pack_quantities_job(spark, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    t = Tables(spark, base_dir)
    return pack_quantities(t.item_location_snapshot, t.products, t.item_location_vendor, t.warehouses, cfg)


def product_profile_job(spark, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    return profile_for(Tables(spark, base_dir), cfg)


def damage_lines_job(spark, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    return damage_lines(Tables(spark, base_dir), cfg)


def damage_incidents_job(spark, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    return damage_incidents(Tables(spark, base_dir), cfg)


def stage_temp_table_job(spark, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    """The detected incidents staged once under the session name ``staged_incidents``."""
    from dockwatch.sources.tables import stage

    return stage(damage_incidents(Tables(spark, base_dir), cfg), "staged_incidents")


def damage_incidents_dedup_job(spark, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    return damage_incidents_dedup(Tables(spark, base_dir), cfg)


def active_rebate_vendors_job(spark, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    return active_rebate_vendors(Tables(spark, base_dir).deals, cfg.as_of)


def damage_type_recode_job(spark, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    t = Tables(spark, base_dir)
    return damage_type_recode(t.tran_log, t.reasons, cfg)
