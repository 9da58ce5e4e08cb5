"""Suggested places against a comparison with every name."""

import random

from gridworks.plans.stations import suggest_places


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_brute_force(spark):
    """Made-up names with accents, repeats and long texts; typed with up to four edits."""
    r = random.Random(4)
    word = lambda n: "".join(r.choice("abcé😀o ") for _ in range(n)).strip() or "a"
    names = [word(r.choice([1, 2, 3, 5, 8, 11, 12, 13, 14, 15, 20])) for _ in range(150)] + ["x" * 3000 + "end", "Kaloek"]
    places = [(i, n, "c", float(i), -float(i), r.choice([5, 7])) for i, n in enumerate(names)]
    typed = ["kaoek", "", "x" * 2999 + "end", "x" * 3000 + "eee"]
    for name in names[:150]:
        t = list(" ".join(name.lower().split()))
        for _ in range(r.randint(0, 4)):
            i = r.randint(0, len(t))
            t[i: i + r.randint(0, 1)] = r.choice(["", "a", "é"])
        typed.append("".join(t))
    requests = [(i, t) for i, t in enumerate(typed * 2)]
    found = {x["request_id"]: (x["place_id"], x["distance"]) for x in suggest_places(
        spark.createDataFrame(requests, "request_id bigint, typed string"),
        spark.createDataFrame(places, "place_id bigint, name string, country string, lat double, lon double, population bigint")).collect()}
    keys = [" ".join(n.split()).lower() for n in names]
    expected = {}
    for i, t in requests:
        near = [(distance(t, k), -p[5], p[0]) for k, p in zip(keys, places) if abs(len(k) - len(t)) <= 2]
        if near and min(near)[0] <= 2:
            expected[i] = (min(near)[2], min(near)[0])
    assert found == expected and found[0] == (151, 1)
