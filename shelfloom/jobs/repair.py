"""Backfill missing links from products to their ancestor categories."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfloom.operators import hierarchy
from shelfloom.plans.staging import stage
from shelfloom.schema import CATEGORY_HIERARCHY, PRODUCT_CATEGORY
from shelfloom.sources.store import TableStore


def repair_category_links(store: TableStore) -> DataFrame:
    """Deduplicate, backfill and publish ``product_category``, returning the added links.

    The category reports rely on ancestor links, which a full load creates but a feed may omit.
    The repair is idempotent.
    """
    draft = store.draft()
    existing_links = stage(draft.read(PRODUCT_CATEGORY).distinct())
    missing_links = stage(
        hierarchy.find_missing_links(draft.read(CATEGORY_HIERARCHY), existing_links)
    )
    draft.replace(
        PRODUCT_CATEGORY, existing_links.unionByName(missing_links.drop("distance"))
    )
    draft.publish()
    return missing_links
