"""Near copies, benchmark passages, URL rules and mixing against plain Python."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.brute import LOWER, ODD_TEXTS, alphanumeric, documents, spaced
from tidemark.llm import decontamination, mixing, simhash, urls
from tidemark.llm.components import components


def fingerprint(text):
    words = spaced((text or "").translate(LOWER))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def groups(ids, prints, bits=3):
    """The smallest id reachable from every row over links of at most ``bits`` differing bits."""
    found = {}
    for k in range(len(ids)):
        if k in found:
            continue
        reached, edge = {k}, [k]
        while edge:
            here = edge.pop()
            near = {j for j in range(len(ids)) if j not in reached and (prints[here] ^ prints[j]).bit_count() <= bits}
            reached |= near
            edge += near
        found.update({j: min(ids[i] for i in reached) for j in reached})
    return [found[k] for k in range(len(ids))]


def test_near_duplicate_groups(spark):
    random.seed(1)
    words = [f"w{k}" for k in range(3000)]
    texts = list(ODD_TEXTS)
    for _ in range(12):
        text = random.sample(words, 150)
        for _ in range(5):
            text[random.randrange(150)] = "changed"
            texts.append(" ".join(text))
    rows = simhash.near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    prints = [fingerprint(t) for t in texts]
    assert [int(r.fingerprint, 16) for r in rows] == prints
    assert [r.component_id for r in rows] == groups([r.doc_id for r in rows], prints)


def test_links_connect_dense_fingerprints_like_all_pairs(spark):
    random.seed(2)
    prints = sorted({random.getrandbits(12) << 20 for _ in range(300)} | {random.getrandbits(63) for _ in range(50)})
    edges = simhash.links(spark.createDataFrame([(p,) for p in prints], "print long"))
    roots = {r.node: r.root for r in components(edges).collect()}
    assert [roots.get(p, p) for p in prints] == groups(prints, prints)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(500, 501), (7, 7), (501, 500)], "a long, b long")
    assert {(r.node, r.root) for r in components(edges).collect()} == {(k, 0) for k in range(201)} | {(500, 500), (501, 500)}
    assert components(edges.limit(0)).count() == 0


def passages(texts, items, span=10):
    windows = {}
    for item, text in items:
        words = alphanumeric(text)
        n = min(span, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[k : k + n]), set()).add(str(item))
    out = []
    for text in texts:
        words, hit, found = alphanumeric(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if items_here := windows.get(tuple(words[k : k + n])):
                    hit |= set(range(k, k + n))
                    found |= items_here
        out.append((len(words), len(hit), sorted(found)))
    return out


def test_shared_passages(spark):
    random.seed(3)
    word = lambda: random.choice("abcdefgh")
    items = [(k, " ".join(word() for _ in range(n))) for k, n in enumerate([3, 9, 10, 11, 30, 30, 5, 0])] + [(4, None), (3, "one two three four")]
    texts = [" ".join(word() for _ in range(200)) for _ in range(10)] + [f"x, {text}. y" for _, text in items] + ODD_TEXTS
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.passage_hits(documents(spark, texts), table).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, list(r["items"])) for r in rows] == passages(texts, items)


@pytest.mark.parametrize("slots", [64, 1 << 22])
def test_passages_do_not_depend_on_the_bitmap(spark, data_root, slots):
    docs, items = (spark.read.parquet(f"{data_root}/odd/{name}.parquet") for name in ("documents", "benchmark"))
    rows = decontamination.passage_hits(docs.limit(300), items, slots=slots).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert [(r.n_words, r.n_hit, list(r["items"])) for r in rows] == passages(
        [texts[r.doc_id] for r in rows], [(r.item_id, r.text) for r in items.collect()]
    )


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("org", "/fr/", "allow"), ("b.org", "/", "block"), ("net", "/", "block")]
    addresses = {
        "http://x.NET/q": ("x.net", "/q", "net/", "block"), "https://w.a.net/en/1?x#y": ("w.a.net", "/en/1", "a.net/en/", "allow"),
        "https://w.a.net/en": ("w.a.net", "/en", "net/", "block"), "http://b.org/fr/x/y/": ("b.org", "/fr/x/y/", "org/fr/", "allow"),
        "http://b.org": ("b.org", "", None, "allow"), "x.net/": ("", "", None, "allow"), "http://anet/": ("anet", "/", None, "allow"),
        None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "old") for url in addresses], "url string, verdict string")
    rows = urls.judged(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == addresses


def plain_verdict(url, rules):
    host, path = "", ""
    if "://" in (url or ""):
        host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", url.split("://", 1)[1], re.DOTALL).groups()
        host = host.translate(LOWER)
    fitting = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *(max(fitting)[3:] if fitting else (None, "allow")))


def test_url_rules_against_a_plain_loop(spark):
    random.seed(11)
    host = lambda most: ".".join(random.choices(["a", "b", "net", "org"], k=random.randint(1, most)))
    path = lambda most: "".join("/" + part for part in random.choices(["x", "y", "en", ""], k=random.randint(0, most)))
    rules = sorted({(host(3), path(2).rstrip("/") + "/"): random.choice(["allow", "block"]) for _ in range(60)}.items())
    rules = [(h, p, verdict) for (h, p), verdict in rules]
    addresses = [f"http://{host(4)}{path(4)}{random.choice(['', '/', '?q=/en/', '#/x/'])}" for _ in range(600)] + ["://", "a/b", "http:///x/", "x://NET/En/"]
    pages = spark.createDataFrame([(url, 1, 2) for url in addresses], "url string, _folder int, _decision int")
    rows = urls.judged(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(rows) == len(addresses)
    assert [tuple(r)[1:] for r in rows] == [(1, 2, *plain_verdict(r.url, rules)) for r in rows]


def test_budgets_go_to_siblings_first(spark):
    leaves = [("a", "x", "1", 100), ("a", "x", "2", 1000), ("a", "y", "3", 10), ("b", "x", "4", 10_000)]
    table = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long")
    share = lambda total, weights: {r.source: r.budget for r in mixing.budgets(table, ["domain", "lang", "source"], total, weights, 1).collect()}
    assert share(2000, {}) == {"1": 100, "2": 890, "3": 10, "4": 1000}
    assert share(99_999, {}) == {"1": 100, "2": 1000, "3": 10, "4": 10_000}
    assert share(900, {"domain": {"b": 0.0}}) == {"1": 100, "2": 790, "3": 10, "4": 0}
    # Room below a weight of zero is none: the other domain gets what "a" cannot use.
    assert share(2000, {"source": {"2": 0.0}}) == {"1": 100, "2": 0, "3": 10, "4": 1890}


def plain_budgets(leaves, budget, weights, depth=0):
    """The budget of every leaf, shared out child by child: full children leave, the rest share again."""
    if depth == 3:
        return {leaves[0][2]: budget}
    weight = lambda level, value: weights.get(level, {}).get(value, 1.0)
    levels = ("domain", "lang", "source")
    usable = lambda leaf: all(weight(level, value) > 0 for level, value in zip(levels, leaf))
    families = {}
    for leaf in leaves:
        families.setdefault(leaf[depth], []).append(leaf)
    room = {name: sum(leaf[3] for leaf in family if usable(leaf)) for name, family in families.items()}
    given, open_children, left = dict.fromkeys(families, 0.0), {n for n in families if room[n]}, budget
    while open_children:
        total = sum(weight(levels[depth], n) for n in open_children)
        full = {n for n in open_children if room[n] <= left * weight(levels[depth], n) / total + 1e-9}
        for name in full or open_children:
            given[name] = room[name] if full else left * weight(levels[depth], name) / total
        left -= sum(room[n] for n in full)
        open_children = open_children - full if full else set()
    return {leaf: b for name, family in families.items() for leaf, b in plain_budgets(family, given[name], weights, depth + 1).items()}


@pytest.mark.parametrize("seed", range(4))
def test_budgets_equal_a_plain_distribution(spark, seed):
    rng = random.Random(seed)
    leaves = [(rng.choice("ab"), rng.choice("xyz"), str(k), rng.randrange(1, 5000)) for k in range(15)]
    weights = {"domain": {"a": 2.5}, "lang": {"x": 3.0, "z": 0.0}, "source": {str(k): rng.choice([0.0, 0.5, 4.0]) for k in range(8)}}
    budget = rng.randrange(1000, 30_000)
    table = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long")
    found = {r.source: r.budget for r in mixing.budgets(table, ["domain", "lang", "source"], budget, weights, 1).collect()}
    assert found == pytest.approx(plain_budgets(leaves, budget, weights), abs=1e-6)


def test_mixture_keeps_columns_of_any_name(spark):
    docs = documents(spark, ["a b", "c"]).withColumns({n: F.lit("mine") for n in ("_id", "_lang", "_times", "__slice")})
    rows = mixing.mix(docs, {"lang": F.col("lang")}, {})
    assert rows.columns == [*docs.columns, "epoch"] and rows.where("_id = 'mine' and _lang = 'mine'").count() == 2


def test_mixture_takes_whole_epochs_and_a_prefix(spark):
    texts = ["w " * (k % 7 + 1) for k in range(300)] + ODD_TEXTS[:4]
    docs = documents(spark, texts)
    rows = mixing.mix(docs, {"lang": F.col("lang"), "source": F.col("source")}, {"source": {"web": 9.0}}, 0.9).collect()
    words = lambda web: sum(len(spaced(r.text)) for r in rows if (r.source == "web") == web)
    total = sum(len(spaced(t)) for t in texts)
    assert 0 <= 0.9 * total * 0.9 - words(True) <= 7 and 0 <= 0.9 * total * 0.1 - words(False) <= 7
    epochs = {}
    for r in rows:
        epochs.setdefault(r.doc_id, []).append(r.epoch)
    assert all(sorted(e) == list(range(len(e))) for e in epochs.values())
    assert len({len(e) for k, e in epochs.items() if k % 3 == 0}) <= 2
    assert mixing.mix(docs.limit(0), {"lang": F.col("lang")}, {}).count() == 0
