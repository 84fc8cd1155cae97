"""Mine frequent itemsets and association rules from products that customers review together.

Itemsets grow level by level, as in Eclat (Zaki, TKDE 2000), using (itemset, customer) rows. Baskets
are never collected or expanded into subsets, so they can be arbitrarily large. Each itemset is
ordered from its rarest product, and only that product's customers are tracked, so a product that
appears in a third of all baskets is only ever used as a lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.plans.joins import skew_join, union_all
from shelfloom.plans.overlap import overlapping_pairs, set_sizes
from shelfloom.plans.staging import stage, stage_bulky, stage_with_metrics


def frequent_sets(reviews: DataFrame, min_support: int = 10) -> DataFrame:
    """Return ``asins, support`` for all itemsets reviewed by at least ``min_support`` customers."""
    product_customers = reviews.select("product_asin", "customer_id").toDF(
        "owner", "item"
    )
    product_customers = stage_bulky(product_customers.distinct())
    frequent_products = stage_with_metrics(
        set_sizes(product_customers).filter(F.col("size") >= min_support)
    )
    memberships = stage_bulky(
        skew_join(
            product_customers, frequent_products.as_lookup(), "owner", "left_semi"
        )
    )
    frequent_pairs = stage(overlapping_pairs(memberships, min_shared=min_support))
    successors = frequent_pairs.select("owner1", "owner2").toDF("last", "owner")

    levels = [
        frequent_products.rows.select(F.array("owner"), "size").toDF("asins", "support")
    ]
    itemset_customers = memberships.select(F.array("owner").alias("asins"), "item")
    candidates = stage_with_metrics(
        successors.select(F.array("last").alias("asins"), "owner")
    )
    while candidates.count:
        candidate_customers = skew_join(
            itemset_customers, candidates.as_lookup(), "asins"
        )
        matched = candidate_customers.join(memberships, ["owner", "item"], "left_semi")
        extended_itemset = F.array_append("asins", F.col("owner")).alias("asins")
        itemset_customers = stage_bulky(matched.select(extended_itemset, "item"))
        # Itemsets are extended by a sibling's last product, so this level has all the rows needed.
        memberships = itemset_customers.select(
            F.element_at("asins", -1).alias("owner"), "item"
        )
        support_counts = itemset_customers.groupBy("asins").agg(
            F.count("*").alias("support")
        )
        levels.append(stage(support_counts.filter(F.col("support") >= min_support)))
        candidates = candidates.replaced_by(
            _candidate_extensions(levels[-1], successors)
        )
    return union_all(levels)


def association_rules(reviews: DataFrame, min_support: int = 10) -> DataFrame:
    """Return one rule per multi-product frequent itemset and member, with it as the consequent.

    ``confidence`` is the fraction of baskets with the antecedent that also contain the consequent.
    ``lift`` is confidence divided by the fraction of all baskets that contain the consequent.
    """
    basket_count = reviews.select("customer_id").distinct().count()
    sets = frequent_sets(reviews, min_support)
    rules = sets.filter(F.size("asins") > 1).withColumn("member", F.explode("asins"))
    rule_sides = {
        "others": F.array_remove("asins", F.col("member")),
        "alone": F.array("member"),
    }
    for name, subset in rule_sides.items():
        rules = skew_join(
            rules.withColumn(name, subset), sets.toDF(name, f"{name}_support"), name
        )
    confidence = F.col("support") / F.col("others_support")
    return rules.select(
        F.array_join(F.sort_array("others"), ",").alias("antecedent_asins"),
        F.col("member").alias("consequent_asin"),
        F.size("asins").alias("set_size"),
        "support",
        confidence.alias("confidence"),
        (confidence / (F.col("alone_support") / basket_count)).alias("lift"),
    )


def _candidate_extensions(sets: DataFrame, successors: DataFrame) -> DataFrame:
    """Return ``asins, owner`` for products frequent both with and in place of a set's last item."""
    extended = skew_join(
        sets.withColumn("last", F.element_at("asins", -1)), successors, "last"
    )
    sibling = F.array_append(F.array_remove("asins", F.col("last")), F.col("owner"))
    frequent_siblings = sets.select(F.col("asins").alias("sibling"))
    candidates = extended.withColumn("sibling", sibling).join(
        frequent_siblings, "sibling", "left_semi"
    )
    return candidates.select("asins", "owner")
