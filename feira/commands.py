"""Registry of CLI jobs and queries, grouped by topic. Each function's parameters become its CLI arguments."""

from __future__ import annotations

from collections.abc import Callable

from feira.jobs import (
    admission,
    audit,
    delivery_model,
    load,
    masters,
    order_collection,
    order_table,
    publish_marts,
    rekey,
    review_search,
    satisfaction_model,
    sync,
    upkeep,
    validation,
    warehouses,
    zones,
)
from feira.plans import (
    changes,
    documents,
    estimates,
    exploration,
    fuzzy,
    geography,
    load_tests,
    product_search,
    profiling,
    promotions,
    quality,
    reports,
    routines,
)
from feira.streaming import audit_trail, live_tables, monitoring

COMMAND_GROUPS: dict[str, dict[str, Callable]] = {
    "Loading": {
        "load": load.load_all,
        "load-reviews": load.load_reviews,
        "load-places": load.load_places,
        "load-and-publish": load.load_and_publish,
        "assign-keys": rekey.assign_surrogate_keys,
        "insert-new-orders": order_table.insert_new_orders,
        "add-year": order_table.add_year_partition,
    },
    "Master data": {
        "store-masters": masters.store_masters,
        "edit-rows": masters.edit_from_file,
        "delete-rows": masters.delete_from_files,
    },
    "Upkeep": {
        "compare-counts": upkeep.compare_counts,
        "inventory": upkeep.inventory,
        "compact": upkeep.compact_tables,
        "colocate-orders": upkeep.colocate_orders,
        "obsolete-folders": upkeep.obsolete_folders,
    },
    "Marts and reports": {
        "refresh-marts": publish_marts.refresh_after_changes,
        "publish-sales": publish_marts.publish_sales,
        "publish-segments": publish_marts.publish_segments,
        "publish-sellers": publish_marts.publish_sellers,
        "top-categories": reports.top_categories,
        "monthly-trend": reports.monthly_trend,
        "segment-summary": reports.segment_summary,
        "sellers-by-state": reports.sellers_by_state,
        "payments-by-state": reports.payments_by_state,
        "delivery-by-state": reports.delivery_by_state,
        "order-totals": reports.order_totals,
        "state-dashboard": reports.state_dashboard,
        "payments-in-periods": reports.payments_in_periods,
        "open-orders": reports.open_orders,
        "orders-between": order_table.orders_between,
        "count-orders": order_table.count_orders,
        "find-orders": order_table.find_orders,
        "sql": routines.run_sql,
    },
    "Documents": {
        "sync-orders": sync.sync_orders,
        "sync-products": sync.sync_products,
        "sync-sellers": sync.sync_sellers,
        "attach-review-scores": order_collection.attach_review_scores,
        "reconcile": order_collection.reconcile_statuses,
        "stale-documents": order_collection.stale_documents,
        "find-documents": order_collection.find_documents,
        "items-in-state": order_collection.items_in_state,
        "totals-by-state": order_collection.totals_by_state,
        "reviews-with-score": documents.reviews_with_score,
    },
    "Changes": {
        "follow-shop": live_tables.follow_shop,
        "follow-orders": live_tables.follow_orders,
        "follow-documents": live_tables.follow_documents,
        "follow-sales": live_tables.follow_sales,
        "publish-notices": monitoring.publish_notices,
        "count-changes": monitoring.count_changes,
        "follow-audit-log": audit_trail.follow_audit_log,
        "write-audit-log": audit.write_audit_log,
        "search-audit-log": audit.search_audit_log,
        "snapshot-orders": audit.snapshot_current_orders,
        "snapshot-table": audit.snapshot_table,
        "table-activity": changes.table_activity,
    },
    "Quality": {
        "reject-counts": quality.reject_counts,
        "value-violations": quality.value_violations,
        "key-violations": quality.key_violations,
        "document-violations": validation.document_violations,
        "integrity-report": quality.integrity_report,
        "payment-fanout": quality.payment_fanout,
    },
    "Exploration": {
        "key-figures": exploration.key_figures,
        "table-profile": profiling.table_profile,
        "null-report": profiling.null_report,
        "null-patterns": profiling.null_patterns,
        "describe": profiling.describe_numbers,
        "lines-per-order": exploration.lines_per_order,
        "monthly-volume": exploration.monthly_volume,
        "weekday-hours": exploration.weekday_hour_matrix,
        "value-counts": exploration.value_counts,
        "best-selling-categories": exploration.best_selling_categories,
        "histograms": exploration.histograms,
        "review-scores": exploration.review_scores,
        "category-scores": exploration.category_scores,
        "delivery-metrics": exploration.delivery_metrics,
        "map-sample": exploration.map_sample,
        "distinct-counts": estimates.distinct_counts,
    },
    "Geography": {
        "warehouse-distances": geography.warehouse_distances,
        "nearest-warehouse": geography.nearest_warehouse,
        "customers-near-warehouse": geography.customers_near_warehouse,
        "warehouse-coverage": warehouses.warehouse_coverage,
        "change-warehouses": warehouses.change_register,
        "warehouse-changeover": warehouses.warehouse_changeover,
        "warehouse-siting": geography.warehouse_siting,
        "shipping-costs": geography.shipping_costs,
        "shipping-by-state": routines.shipping_by_state,
        "places-near": geography.places_near,
        "places-within": zones.places_within,
        "nearest-seller": geography.nearest_seller,
        "seller-reach": geography.seller_reach,
    },
    "Search": {
        "search-products": fuzzy.search_products,
        "search-specifications": product_search.search_specifications,
        "nearest-categories": fuzzy.nearest_categories,
        "autocomplete": fuzzy.autocomplete,
        "match-cities": fuzzy.match_cities,
        "group-cities": fuzzy.group_cities,
        "index-reviews": review_search.build_index,
        "search-words": review_search.search_words,
        "search-reviews": review_search.search_ranked,
    },
    "Promotions": {
        "overlapping-promotions": promotions.overlapping_promotions,
        "admit-promotions": admission.admit_promotions,
        "discounted-items": promotions.discounted_items,
    },
    "Load tests": {
        "load-test-report": load_tests.load_test_report,
        "engine-comparison": load_tests.engine_comparison,
        "break-points": load_tests.break_points,
        "scaling-factor": load_tests.scaling_factor,
        "tuning-gains": load_tests.tuning_gains,
        "latency-percentiles": estimates.latency_percentiles,
    },
    "Models": {
        "train-delivery-model": delivery_model.backtest,
        "predict-deliveries": delivery_model.predict_pending,
        "train-satisfaction-model": satisfaction_model.backtest,
        "predict-satisfaction": satisfaction_model.predict_all,
    },
}
