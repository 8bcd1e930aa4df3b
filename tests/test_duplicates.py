"""Similar customer names against comparing every pair, with names of all lengths."""

from __future__ import annotations

import itertools
import random

from leaseflow.operators import duplicates
from leaseflow.operators.duplicates import duplicate_customers
from leaseflow.schemas import BORROWERS


def pieces(name):
    return {name[at : at + 3] for at in range(max(len(name) - 2, 1))}


def expected(rows):
    names = [(row[0], " ".join((row[1] or "").lower().split())) for row in rows]
    names = [(customer, name, pieces(name)) for customer, name in names if name]
    found = {}
    for customer, name, own in names:
        for other, other_name, others in names:
            shared, total = len(own & others), len(own | others)
            if customer != other and 5 * shared >= 4 * total:
                key = (customer, name, other_name, round(shared / total, 9))
                found[key] = found.get(key, 0) + 1
    return found


def varied_names(count):
    """Made-up names of 1 to 250 characters, most of them close to another one."""
    draw = random.Random(5)
    names = ["aaa", "aaaa", "AAAAA", "ab", "AB ", "a", "abcd", "abcde", "abcdef", " ", None, "Ann\t\n Lee", "ann lee", "Ånn Lee"]
    while len(names) < count:
        size = draw.choice([4, 8, 15, 25, 38, 42, 46, 52, 90, 250])
        name = "".join(draw.choice("abcdefghij klmø") for _ in range(size))
        names.append(name)
        for _ in range(3):
            at = draw.randrange(len(name))
            name = name[:at] + draw.choice(["", "x", "yz"]) + name[at + draw.choice([0, 1]) :]
            names.append(name)
    return names


def test_equals_comparing_all_pairs(spark):
    rows = [(f"C{n}", name, None, None, None) for n, name in enumerate(varied_names(400))]
    result = duplicate_customers(spark.createDataFrame(rows, BORROWERS)).collect()
    found = {(r[0], r[1], r[2], round(r[3], 9)): r[4] for r in result}
    assert len(found) == len(result) > 400
    assert found == expected(rows)


def test_a_very_common_name(spark):
    rows = [(f"C{n}", "Jonas Lund" if n % 3 else f"Customer {n}", None, None, None) for n in range(3000)]
    result = duplicate_customers(spark.createDataFrame(rows, BORROWERS)).where("name = 'jonas lund'").collect()
    assert len(result) == 2000 and {tuple(r[1:]) for r in result} == {("jonas lund", "jonas lund", 1.0, 1999)}


def phrase_names():
    """Made-up names that all end in the same long phrase, written once to three times."""
    draw = random.Random(8)
    parts = ["berg", "dan", "fin", "gaard", "holm", "järvi", "lund", "mäki", "nor", "strand", "sve", "vik"]
    phrase = " equipment and vehicle finance division"
    people = itertools.product(["aino", "elias", "jonas", "sofie"], parts, parts)
    return [f"{first} {a}{b}{phrase * draw.choice([1, 2, 3])}" for first, a, b in people]


def test_names_with_a_long_phrase_in_common(spark):
    names = phrase_names()
    rows = [(f"C{n}", name, None, None, None) for n, name in enumerate(names)]
    result = duplicate_customers(spark.createDataFrame(rows, BORROWERS)).collect()
    found = {(r[0], r[1], r[2], round(r[3], 9)): r[4] for r in result}
    assert len(found) == len(result) and found == expected(rows)
    # Hardly any pair is compared piece by piece that is not similar.
    sets = duplicates._piece_sets(spark.createDataFrame([(name,) for name in names], "name string")).checkpoint()
    similar = duplicates._similar_pairs(sets).count()
    assert similar <= duplicates._candidates(sets).count() <= 2 * similar < sets.count() ** 2 / 8
