import random
from itertools import combinations

from routewise.operators.groups import customers_under_two_numbers


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_groups(rows, edits):
    """Every pair compared, groups joined one link at a time."""
    group = {number: {number} for number, _, _ in rows}
    known = [(number, name.lower(), address.lower()) for number, name, address in rows if name is not None and address is not None]
    digits = lambda text: [c for c in text if c in "0123456789"]
    for (a, name, address), (b, other, place) in combinations(known, 2):
        if digits(address) == digits(place) and distance(name, other) + distance(address, place) <= edits:
            joined = group[a] | group[b]
            for number in joined:
                group[number] = joined
    return {(number, min(own), len(own)) for number, own in group.items() if len(own) > 1}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    # Made-up shops: a few texts with up to four edits each, chains of edits, and odd values.
    pick = random.Random(8)
    rows = []
    for shop in range(40):
        name, address = f"{pick.choice(['Café', 'Shop', 'X', ''])} {pick.choice('abcdef') * pick.randint(0, 5)}", f"{shop % 9} {pick.choice(['Main St', 'Ü', ''])}"
        for copy in range(6):
            rows.append((f"{shop}-{copy}", name, address))
            text = list(name)
            for _ in range(pick.randint(0, 2)):
                at = pick.randint(0, len(text))
                text[at : at + pick.randint(0, 1)] = pick.choice(["", "z", "É"])
            name = "".join(text)
            address = address.upper() if pick.random() < 0.3 else address + pick.choice(["", "", ".", "1"])
    rows += [("n1", None, "1 Main St"), ("n2", None, "1 Main St"), ("n3", "Shop", None), ("n4", "", ""), ("n5", "", "")]
    table = spark.createDataFrame(rows, "number string, name string, address string").repartition(4)
    found = customers_under_two_numbers(table).collect()
    assert len(found) == len({row.number for row in found})
    assert {tuple(row) for row in found} == plain_groups(rows, 2)
    assert customers_under_two_numbers(table.limit(0)).collect() == []
