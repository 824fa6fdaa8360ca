"""Customers registered more than once (all people and contacts are made up for the tests)."""

import itertools
import random

from bosun.operators.registrations import duplicate_registrations

SCHEMA = "customer_id long, legal_name string, tax_id string, email string, phone string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def groups_by_hand(people):
    clean = lambda v: (v or "").strip().lower() or None
    phone = lambda v: "".join(c for c in v or "" if c.isdigit())[-11:] or None
    contacts = {p[0]: (clean(p[2]), clean(p[3]), phone(p[4])) for p in people}
    group = {p[0]: p[0] for p in people}
    for a, b in itertools.combinations(people, 2):
        shared = any(x is not None and x == y for x, y in zip(contacts[a[0]], contacts[b[0]]))
        if shared and edits(clean(a[1]) or "", clean(b[1]) or "") <= 2:
            low, high = sorted((group[a[0]], group[b[0]]))
            group = {i: low if g == high else g for i, g in group.items()}
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    return {(i, g, sizes[g]) for i, g in group.items() if sizes[g] > 1}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(3)
    people = []
    for i in range(150):
        name = list(rnd.choice(["Ana Sá", "João Mar", "Barcos Ltda", "Rui Vaz"]))
        for _ in range(rnd.randrange(4)):
            name[rnd.randrange(len(name))] = rnd.choice("xyzé")
        pick = lambda values: rnd.choice([None, "", " ", *values])
        people.append((i, " " + "".join(name).upper() if i % 3 else "".join(name), pick([f"{rnd.randrange(60):011}"]),
                       pick([f"P{rnd.randrange(40)}@x.example ", f"p{rnd.randrange(40)}@x.example"]),
                       pick([f"+55 (11) 9{rnd.randrange(40):04}-0000", f"119{rnd.randrange(40):04}0000"])))
    people += [(200 + i, "Call Centre", None, None, "0800 1") for i in range(40)]
    found = duplicate_registrations(spark.createDataFrame(people, SCHEMA))
    assert {tuple(r) for r in found.collect()} == groups_by_hand(people)
    assert duplicate_registrations(spark.createDataFrame([], SCHEMA)).count() == 0
