"""Tests for matching clients to accounting customers by number and by fuzzy name match."""

from random import Random

from minutebook.operators import master_data
from minutebook.operators.spelling import find_fuzzy_matches
from tests.support.compare import collect_by_key, rows
from tests.support.files import make_df
from tests.support.records import account, client, make_customer


def edit_distance(source, target):
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        current_row = [i]
        for j, target_char in enumerate(target):
            substitution_cost = previous_row[j] + (source_char != target_char)
            current_row.append(
                min(substitution_cost, previous_row[j + 1] + 1, current_row[-1] + 1)
            )
        previous_row = current_row
    return previous_row[-1]


def test_fuzzy_matches_equal_brute_force_results(spark):
    rng = Random(0)

    def add_typos(word):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", "a", "z"])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    words = {
        "".join(rng.choices("abc", k=length)) for length in [*range(1, 30), 60] * 2
    }
    variants = {add_typos(word) for word in sorted(words) * 5}
    pairs = (
        (word, variant, edit_distance(word, variant))
        for word in words
        for variant in variants
    )
    matches_df = find_fuzzy_matches(
        *(make_df(spark, "name string", zip(names)) for names in (words, variants))
    )
    assert rows(matches_df) == sorted(pair for pair in pairs if pair[2] <= 2)


def test_customer_match_uses_literal_prefix_and_breaks_ties_by_min_id(make_tables):
    tables = make_tables(
        client_orgs=[
            client("10001"),
            client("100012"),
            client("1000_"),
            client("20000"),
        ],
        accounting_customers=[
            make_customer("9", "10001 - Acme", "nine@acme.example"),
            make_customer("10", "100012 - Longer", email=None),
            make_customer("11", " 20000 - Padded"),
            make_customer("12", None),
        ],
    )
    matches_df = master_data.customer_match(
        tables.client_orgs, tables.accounting_customers
    )
    assert collect_by_key(
        matches_df, "client_number", "match_count", "customer_id", "email"
    ) == {
        "10001": (2, "10", None),
        "100012": (1, "10", None),
        "1000_": (0, None, None),
        "20000": (0, None, None),
    }


def test_suggests_only_unmatched_customers_ranked_by_edit_distance(make_tables):
    tables = make_tables(
        client_orgs=[client("10001"), client("10002")],
        crm_accounts=[
            account("10001", name="Harbor Tax"),
            account("10002", name="Harbor Tax"),
        ],
        accounting_customers=[
            make_customer("1", "Harbour Tax"),
            make_customer("2", "HARBOR-TAX (2)"),
            make_customer("3", "10002 - Harbor Tax"),
            make_customer("4", "Harbor Taxation"),
        ],
    )
    suggestions_df = master_data.suggest_customer_matches(
        tables.client_orgs, tables.crm_accounts, tables.accounting_customers
    )
    assert rows(suggestions_df) == [("10001", "1", 1, 2), ("10001", "2", 0, 1)]


def test_clients_are_linked_only_by_non_empty_values_of_the_same_attribute(make_tables):
    tables = make_tables(
        client_orgs=[
            client("1", workspace="w1", organization="o1"),
            client("2", workspace="w2", organization="o1"),
            client("3", workspace=None, organization=""),
            client("4", workspace=None, organization=""),
            client("5", workspace="o1", organization="w1"),
        ],
        accounting_customers=[
            make_customer("a", "2", "Pay@x.example"),
            make_customer("b", "3", "pay@X.example"),
        ],
    )
    groups_df = master_data.group_linked_clients(
        tables.client_orgs, tables.accounting_customers
    )
    linked = [("1", "1", 3), ("2", "1", 3), ("3", "1", 3)]
    unlinked = [("4", "4", 1), ("5", "5", 1)]
    assert rows(groups_df) == linked + unlinked
