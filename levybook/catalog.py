"""Registry of built-in queries by name. Each takes a SparkSession and the source tables directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from levybook.audits import coverage, land, zips
from levybook.audits import pages as page_audits
from levybook.audits import roll as roll_audits
from levybook.audits import treasurer as treasurer_audits
from levybook.linkage import entities, sites
from levybook.linkage import owners as owner_links
from levybook.models import (
    anomalies,
    effects,
    missing_tax,
    tract_clusters,
    use_category,
)
from levybook.plans import (
    archive,
    backfill,
    categorize,
    charges,
    consolidate,
    full_run,
    layer,
    pages,
    roll,
    scrape,
    tax_table,
    tracts,
    treasurer,
    use_codes,
    validation,
)
from levybook.reports import fairness, land_use, levies, owners, spread, values
from levybook.streaming import crawl
from levybook.streaming import roll as roll_stream
from levybook.streaming import treasurer as treasurer_stream

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in [
        roll.assessor_roll_ingest,
        treasurer.treasurer_record_split,
        treasurer.treasurer_main_records,
        treasurer.treasurer_district_records,
        treasurer.treasurer_personal_records,
        treasurer.treasurer_extract_ingest,
        charges.treasurer_net_tax,
        layer.parcel_layer_ingest,
        layer.use_code_city_refresh,
        use_codes.use_code_classify,
        pages.live_bill_fetch,
        pages.page_amount_extract,
        pages.page_bill_lines,
        archive.fetch_log_archive,
        scrape.zip_work_queue,
        scrape.tax_scrape_pending_zips,
        scrape.tax_rescrape_listed_zips,
        scrape.tax_scrape_catch_up,
        consolidate.tax_consolidate,
        backfill.rescrape_worklist,
        backfill.tax_backfill,
        backfill.backfill_until_settled,
        tax_table.tax_table_upsert,
        validation.treasurer_tax_validation,
        validation.treasurer_dispute_table,
        validation.treasurer_discrepancy_report,
        validation.split_aware_validation,
        tracts.unambiguous_parcel_tracts,
        tracts.ambiguous_tract_report,
        categorize.parcel_tax_categorize,
        categorize.parcel_tax_single_rows,
        full_run.parcel_tax_full_run,
        roll_audits.assessor_row_quarantine,
        roll_audits.parcel_key_duplicates,
        roll_audits.roll_corrections,
        roll_audits.roll_column_profile,
        roll_audits.split_parcel_families,
        roll_audits.roll_changes_since_scrape,
        treasurer_audits.treasurer_record_quarantine,
        treasurer_audits.treasurer_bill_integrity,
        treasurer_audits.cash_value_reconcile,
        treasurer_audits.levy_rate_audit,
        zips.zip_city_validation,
        zips.situs_zip_repair,
        land.parcel_area_reconcile,
        land.parcel_tract_repair,
        page_audits.page_scrape_audit,
        page_audits.page_amount_history,
        page_audits.rescrape_audit_sample,
        coverage.source_coverage,
        coverage.categorize_loss_funnel,
        coverage.approx_dominant_keys,
        land_use.tax_per_acre_by_category,
        land_use.tax_per_acre_by_tract,
        land_use.city_land_and_tax_shares,
        land_use.vacant_land_tax_gap,
        spread.top_parcels_per_zip,
        spread.tax_per_acre_quartiles,
        spread.tax_per_acre_outliers,
        spread.tax_concentration_curve,
        spread.clipped_tax_per_acre,
        spread.approx_tax_per_acre_quantiles,
        levies.levy_totals_by_area,
        levies.forgone_tax_by_area,
        levies.full_bill_by_parcel,
        values.effective_rate_by_legal_class,
        values.legal_class_value_split,
        values.comparable_parcels,
        fairness.assessment_uniformity,
        fairness.land_value_tax_shift,
        owners.owner_portfolios,
        owners.absentee_ownership_by_zip,
        owners.approx_distinct_owners,
        owner_links.similar_owner_names,
        owner_links.owner_networks,
        entities.owner_entity_resolution,
        sites.parcel_assemblages,
        effects.location_and_use_effects,
        missing_tax.missing_tax_model,
        use_category.use_category_model,
        tract_clusters.tract_land_use_clusters,
        anomalies.bill_anomaly_scores,
        roll_stream.stream_roll_ingest,
        treasurer_stream.stream_treasurer_totals,
        crawl.stream_parcel_fetch_state,
        crawl.stream_crawl_health,
        crawl.stream_discrepancy_alerts,
        crawl.stream_fetch_bursts,
    ]
}
