"""Identity clusters on hand-built links: long chains, a heavily shared
contact, and contacts that do not count (made-up contact data)."""

from __future__ import annotations

from claimscope.operators import identity
from claimscope.operators.identity import customer_identity_clusters

COLUMNS = "customerid string, emailid string, phonenos string"


def clusters(spark, rows):
    df = spark.createDataFrame(rows, COLUMNS)
    return {r.customerid: (r.cluster_id, r.cluster_size)
            for r in customer_identity_clusters(df).collect()}


def test_long_chain_is_one_cluster(spark):
    n = 40
    # Customer i shares its phone with i+1 when i is even, its email when odd.
    rows = [(f"c{i:03d}", f"e{(i + 1) // 2}@x.example", f"555-000-{i // 2:04d}")
            for i in range(n)]
    got = clusters(spark, rows)
    assert set(got) == {f"c{i:03d}" for i in range(n)}
    assert set(got.values()) == {("c000", n)}


def test_shared_contact_and_unusable_values(spark):
    rows = [(f"h{i}", "Shared@Hot.Example ", None) for i in range(300)]
    rows += [("x1", "unknown", "000-000-0000"), ("x2", "unknown", "000-000-0000"),
             ("y1", "@nobody", "123-456-7890"), ("y2", None, " 123-456-7890"),
             ("z1", "solo@x.example", None)]
    got = clusters(spark, rows)
    assert got["h0"] == ("h0", 300) and got["h299"] == ("h0", 300)
    assert got["y1"] == ("y1", 2) and got["y2"] == ("y1", 2)
    assert "x1" not in got and "x2" not in got and "z1" not in got


def test_repeated_customer_rows_link_through_any_version(spark):
    rows = [("1", "a@x.example", None), ("1", None, "111-222-3333"),
            ("2", None, "111-222-3333"), ("10", "A@X.example", None)]
    got = clusters(spark, rows)
    assert got == {"1": ("1", 3), "2": ("1", 3), "10": ("1", 3)}


def test_stored_rows_stay_in_proportion_to_the_links(spark, monkeypatch):
    # A chain in the order of its ids, and customers who share nothing.
    n = 200
    rows = [(f"c{i:03d}", f"e{(i + 1) // 2}@x.example", f"555-000-{i // 2:04d}") for i in range(n)]
    rows += [(f"s{i}", f"solo{i}@x.example", f"556-000-{i:04d}") for i in range(n)]
    sizes = []

    def counted(df, name, keep=identity.stored):
        kept = keep(df, name)
        sizes.append(kept.count())
        return kept

    monkeypatch.setattr(identity, "stored", counted)
    assert set(clusters(spark, rows).values()) == {("c000", n)}
    assert sum(sizes) <= 8 * n
