"""Accounts of one person are found through shared emails and phones."""

from tillroll.operators.components import connected_components, links_by_shared_values
from tillroll.plans.accounts import master_accounts

COLUMNS = "customer_id long, email string, phone string, last_name string"


def _masters(spark, rows):
    found = master_accounts(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(found) == len({r.customer_id for r in found})
    return {r.customer_id: (r.master_id, r.n_accounts) for r in found}


def test_a_long_chain_of_accounts_is_one_person(spark):
    """Neighbours share an email or a phone in turn; nobody shares anything with the first."""
    rows = [
        (i * 8 % 101, f"mail{i // 2}@example.org", f"+1 {(i + 1) // 2:04d}", "Moss") for i in range(101)
    ]
    assert _masters(spark, rows) == {i: (0, 101) for i in range(101)}


def test_a_phone_shared_by_many_makes_one_link_per_account(spark):
    values = spark.range(5000).selectExpr("id AS customer_id", "'5550100' AS value")
    links = links_by_shared_values(values, "customer_id", "value")
    assert links.count() == 4999
    assert connected_components(links).where("least = 0").count() == 4999


def test_what_links_accounts_and_what_does_not(spark):
    rows = [
        (1, " Ann@Example.org", "555-0101", "Étoile"), (2, "ann@example.ORG ", None, "other"),
        (3, None, "(555) 0101", " étoile "), (4, None, "5550101", "Etoile"),
        (5, "", "n/a", "Étoile"), (6, "  ", "n/a", "Étoile"), (7, None, "5550101", None), (8, None, "5550101", " "),
        (9, "x", "1", "a"), (9, "x", "1", "a"),
    ]
    alone = {i: (i, 1) for i in range(4, 10)}
    assert _masters(spark, rows) == {1: (1, 3), 2: (1, 3), 3: (1, 3), **alone}
    assert _masters(spark, []) == {}
