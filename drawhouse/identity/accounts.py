"""Link accounts by exact match and find fuzzy matches for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    to_json,
    when,
)

from drawhouse.functions.parsing import date_part_of
from drawhouse.functions.predicates import all_present
from drawhouse.operators.components import connected_components
from drawhouse.operators.joins import salted_join
from drawhouse.operators.similar_text import find_similar_pairs
from drawhouse.sources.scratch import materialize


def group_linked_accounts(registrations: DataFrame) -> DataFrame:
    """Group the accounts in staged registrations into connected components by shared match keys.

    A match key is an e-mail address, or a full name plus date of birth, ignoring case. Each account
    links only to the smallest account with the same key, so a placeholder shared by millions adds
    just one edge per account. The group id is the smallest customer number in the group.
    """
    registrations = registrations.where(col("customernumber").isNotNull())
    email_key = when(col("customeremail").isNotNull(), array(lower("customeremail")))
    name_dob_key = when(
        all_present(["givennames", "familyname", "dateofbirth"]),
        array(
            lower("givennames"), lower("familyname"), date_part_of(col("dateofbirth"))
        ),
    )
    keys = registrations.select(
        col("customernumber").alias("node"),
        explode(array(to_json(email_key), to_json(name_dob_key))).alias("trait"),
    )
    keys = materialize(keys.where(col("trait").isNotNull()).distinct())
    key_stats = keys.groupBy("trait").agg(
        F.min("node").alias("parent"), count("*").alias("n")
    )
    edges = salted_join(keys, key_stats.where("n > 1"), ["trait"], spread_by="node")

    linked = connected_components(edges.where("parent < node")).toDF(
        "customernumber", "group_id"
    )
    sizes = linked.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    members = salted_join(
        linked, sizes, ["group_id"], spread_by="customernumber"
    ).unionByName(sizes.withColumn("customernumber", col("group_id")))
    accounts = registrations.select("customernumber").distinct()
    return accounts.join(members, "customernumber", "left").select(
        "customernumber",
        coalesce("group_id", "customernumber").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def find_near_duplicates(customers: DataFrame) -> DataFrame:
    """Find customer pairs with the same postal code and date of birth and a similar name.

    Lowercased names match within an edit distance of two. Each distinct name is matched once,
    however many customers share it; only matches are expanded into customer pairs.
    """
    blocking_keys = ["postalcode", "born"]
    candidates = customers.where(col("postalcode").isNotNull()).select(
        "postalcode",
        date_part_of(col("dateofbirth")).alias("born"),
        lower(concat_ws(" ", "givennames", "familyname")).alias("text"),
        "customernumber",
        "email",
    )
    candidates = materialize(candidates)
    duplicates = candidates.groupBy(*blocking_keys, "text").count().where("count > 1")
    matches = find_similar_pairs(candidates, blocking_keys).unionByName(
        duplicates.selectExpr(
            *blocking_keys, "text AS text_a", "text AS text_b", "0 AS distance"
        )
    )

    def alias_side(side: str) -> DataFrame:
        return candidates.toDF(
            *blocking_keys, f"text_{side}", f"id_{side}", f"email_{side}"
        )

    left = salted_join(
        alias_side("a"), matches, [*blocking_keys, "text_a"], spread_by="id_a"
    )
    pairs = salted_join(
        materialize(left), alias_side("b"), [*blocking_keys, "text_b"], spread_by="id_a"
    )
    return pairs.where("distance > 0 OR id_a < id_b").select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        "distance",
        (col("email_a") == col("email_b")).alias("same_email"),
    )
