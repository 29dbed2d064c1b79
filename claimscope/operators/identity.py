"""Identity clusters: customer ids linked by a shared mail address or phone.

Each customer of a shared contact value (a usable email or phone) is linked to
the smallest customer of that contact, so a contact shared by a huge number of
customers costs one link each and no pairs; contacts of a single customer drop
out at once.

Connected components are then found by merging: in every round each customer id
is replaced by the foremost of itself and its neighbours, in an order drawn anew
for the round. Linked ids stay linked, and at most about half of them are
expected to remain, whatever the shape of the graph, so all rounds together move
little more than the first one. Replaying the replacements from the last round
to the first gives every customer the id that its cluster ended with.

Each round is stored in the session's work folder: nothing is computed twice, and
joins read both sides straight from a shuffle, so that adaptive execution can
split those of ids with very many links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.operators.skew import skew_join
from claimscope.session import stored

PHONE_PATTERN = r"^[0-9]{3}-[0-9]{3}-[0-9]{4}$"
EMAIL_PATTERN = r"^.+@.+$"


def usable_email(c: Column | str = "emailid") -> Column:
    """Trimmed, lower-cased email holding '@' with text on both sides."""
    e = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(e.rlike(EMAIL_PATTERN), e)


def usable_phone(c: Column | str = "phonenos") -> Column:
    """Trimmed phone of the form ddd-ddd-dddd, not all zeros."""
    p = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(p.rlike(PHONE_PATTERN) & (p != F.lit("000-000-0000")), p)


def contact_links(customers: DataFrame) -> DataFrame:
    """Links (a, b) from each customer of a shared contact to the smallest one.
    Contacts are tagged by kind so an email never meets a phone with the same text."""
    contacts = (customers.where(F.col("customerid").isNotNull())
                .select("customerid", F.explode(F.array(
                    F.concat(F.lit("e:"), usable_email()),
                    F.concat(F.lit("p:"), usable_phone()))).alias("contact"))
                .where(F.col("contact").isNotNull()))
    shared = (contacts.groupBy("contact")
              .agg(F.min("customerid").alias("b"), F.max("customerid").alias("_last"))
              .where(F.col("b") < F.col("_last")).select("contact", "b"))
    return (contacts.join(stored(shared, "shared-contacts"), "contact")
            .where(F.col("customerid") != F.col("b"))
            .select(F.col("customerid").alias("a"), "b").distinct())


def _replacements(links: DataFrame, turn: int) -> DataFrame:
    """(id, into): the foremost of each linked id and its neighbours."""
    def place(c: str) -> Column:
        return F.struct(F.xxhash64(F.lit(turn), c).alias("place"), F.col(c).alias("id"))

    both = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("id"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("id"), F.col("a").alias("other")))).alias("_")).select("_.*")
    foremost = both.groupBy("id").agg(F.min(place("other")).alias("first"))
    return foremost.select("id", F.least(F.col("first"), place("id"))["id"].alias("into"))


def connected_labels(links: DataFrame) -> DataFrame:
    """(customerid, label) for every linked customer: the label is one id of its
    component, the same for all of them."""
    links = stored(links, "identity-links")
    rounds = []
    while not links.isEmpty():
        found = stored(_replacements(links, len(rounds)), "identity-rounds")
        rounds.append(found)
        for end in ("a", "b"):
            links = (links.join(found.withColumnRenamed("id", end), end)
                     .drop(end).withColumnRenamed("into", end))
        links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .distinct(), "identity-links")
    labels = links.select(F.col("a").alias("into"), F.col("b").alias("label"))
    for found in reversed(rounds):
        labels = (found.join(labels, "into", "left")
                  .select(F.col("id").alias("into"), F.coalesce("label", "into").alias("label")))
    return stored(labels.withColumnRenamed("into", "customerid"), "identity-labels")


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """customerid, cluster_id (smallest id of its cluster in code-point
    order) and cluster_size, for clusters of two or more customer ids."""
    labels = connected_labels(contact_links(customers))
    clusters = labels.groupBy("label").agg(F.min("customerid").alias("cluster_id"),
                                           F.count(F.lit(1)).alias("cluster_size"))
    return skew_join(labels, clusters, "label").select("customerid", "cluster_id", "cluster_size")
