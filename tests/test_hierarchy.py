"""Parent walks against a brute-force walk in plain Python."""

import random

from cepflow.operators.hierarchy import inherit_municipality_code, resolve_locality_root

SCHEMA = "loc_nu string, loc_nu_sub string, mun_nu string"


def brute(rows):
    parent, code = {}, {}
    for loc, sub, mun in rows:
        i = int(loc)
        p = int(sub) if sub is not None else None
        c = int(mun) if mun not in (None, "0") else None
        known = parent.get(i)
        if p is not None:
            parent[i] = p if known is None else min(known, p)
        else:
            parent[i] = known
        if c is not None:
            code[i] = min(code.get(i, c), c)
    ids = set(parent)
    parent = {i: (p if p in ids else None) for i, p in parent.items()}
    roots, inherit = {}, {}
    for i in ids:
        seen, cur, depth = {i}, i, 0
        while parent[cur] is not None and parent[cur] not in seen:
            seen.add(parent[cur])
            cur, depth = parent[cur], depth + 1
        roots[i] = (None, None) if parent[cur] is not None else (cur, depth)
        seen, cur, found = {i}, i, (None, None)
        while True:
            if cur in code:
                found = (code[cur], cur)
                break
            nxt = parent[cur]
            if nxt is None or nxt in seen:
                break
            seen.add(nxt)
            cur = nxt
        inherit[i] = found
    return roots, inherit


def random_rows(seed, n=200):
    rnd = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        sub = str(rnd.randint(1, n + 20)) if rnd.random() < 0.7 else None
        mun = str(3500000 + i) if rnd.random() < 0.3 else rnd.choice([None, "0"])
        rows.append((str(i), sub, mun))
        if rnd.random() < 0.05:
            rows.append((str(i), str(rnd.randint(1, n)), None))
    # A self-loop and a two-cycle, made up for the test.
    rows += [(str(n + 1), str(n + 1), None), (str(n + 2), str(n + 3), None),
             (str(n + 3), str(n + 2), None)]
    return rows


def test_walks_match_brute_force(spark):
    for seed in range(3):
        rows = random_rows(seed)
        roots, inherit = brute(rows)
        df = spark.createDataFrame(rows, SCHEMA)
        got_roots = {r.loc_nu: (r.root, r.depth) for r in resolve_locality_root(df).collect()}
        got_inherit = {r.loc_nu: (r.municipio_ibge, r.source_loc_nu)
                       for r in inherit_municipality_code(df).collect()}
        assert got_roots == roots
        assert got_inherit == inherit


def test_long_chain(spark):
    rows = [(str(i), str(i - 1) if i > 1 else None, "3500001" if i == 1 else None)
            for i in range(1, 600)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.loc_nu: r.depth for r in resolve_locality_root(df).collect()}
    assert got[599] == 598 and got[1] == 0
    inherited = {r.loc_nu: r.source_loc_nu for r in inherit_municipality_code(df).collect()}
    assert set(inherited.values()) == {1}
