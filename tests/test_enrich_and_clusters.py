"""Directory card parsing and picking, and match-graph components."""

from __future__ import annotations

import random

from firmlink.operators import cards, clusters, enrich

# A made-up directory result page: two cards, the second with one column
# only, a repeated label and an HTML entity.
PAGE = (
    '<html><body><div class="results">'
    '<div class="card border-bottom-1 border-bottom-success rounded-bottom-0">'
    '<h3 class="card-title"><a href="/e/1">ATLAS NEGOCE SARL</a></h3>'
    '<span class="d-block font-size-base">SARL au capital de 100 000 DH</span>'
    '<div class="card-body">Commerce de gros</div>'
    '<div class="row"><div class="col-md-6"><ul class="list-group">'
    '<li class="list-group-item"><span class="font-weight-semibold">ICE:</span><div class="ml-auto">001122334455667</div></li>'
    '<li class="list-group-item"><span class="font-weight-semibold">Registre du commerce:</span><div class="ml-auto">4455</div></li>'
    '</ul></div><div class="col-md-6"><ul class="list-group">'
    '<li class="list-group-item"><span class="font-weight-semibold">État:</span><div class="ml-auto">Actif</div></li>'
    '<li class="list-group-item">12, Rue des Oliviers, Fes</li>'
    '</ul></div></div></div>'
    '<div class="rounded-bottom-0 card border-bottom-success border-bottom-1">'
    '<h3 class="card-title"><a href="/e/2">ATLAS &amp; CO</a></h3>'
    '<div class="row"><div class="col-md-6"><ul class="list-group">'
    '<li class="list-group-item"><span class="font-weight-semibold">ICE :</span><div class="ml-auto">1</div></li>'
    '<li class="list-group-item"><span class="font-weight-semibold">ICE :</span><div class="ml-auto">2</div></li>'
    '</ul></div></div></div>'
    '</div></body></html>'
)


def test_extract_cards_fields_in_page_order():
    got = cards.extract_cards(PAGE)
    assert [c["name"] for c in got] == ["ATLAS NEGOCE SARL", "ATLAS & CO"]
    first, second = got
    assert first["fields"]["ice"] == "001122334455667"
    assert first["fields"]["registre du commerce"] == "4455"
    assert first["address"] == "12, Rue des Oliviers, Fes"
    assert first["legal_form_and_capital"] == "SARL au capital de 100 000 DH"
    assert second["fields"]["ice"] == "2"  # a repeated label: the later value wins
    assert second["address"] is None


def test_broken_pages_give_no_cards(spark):
    pages = spark.createDataFrame(
        [("ice", "x", ""), ("ice", "y", "<div class='card"), ("name", "z", "<html>erreur 500</html>"), ("ice", "w", PAGE[:400])],
        "search_type string, query string, html string",
    )
    got = enrich.extract_cards(pages).collect()
    assert all(r.query == "w" for r in got)


def test_pick_card_by_name_and_first(spark):
    pages = spark.createDataFrame(
        [("name", "atlas & co", PAGE), ("ice", "001122334455667", PAGE)],
        "search_type string, query string, html string",
    )
    picks = {(r.search_type, r.query): (r.position, r.pick) for r in enrich.pick_card(enrich.extract_cards(pages)).collect()}
    assert picks[("name", "atlas & co")] == (1, "best_name")
    assert picks[("ice", "001122334455667")] == (0, "first")


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_equal_union_find(spark):
    rnd = random.Random(4)
    links = [(f"{rnd.randint(0, 60):03d}", f"{rnd.randint(0, 60):03d}") for _ in range(70)]
    links += links[:5]  # repeated edges change nothing
    df = spark.createDataFrame(links, "numero_personne_host string, bilid string")
    got = {r.node: (r.cluster, r.size) for r in clusters.connected_components(clusters.match_edges(df)).collect()}
    expected = _components([(f"c:{a}", f"r:{b}") for a, b in links])
    assert got == expected


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(1, 200)]
    hub = [(1000 + i, 5000) for i in range(300)]
    odd = [(7000, 7000), (None, 3), (8001, 8000), (8000, 8001)]
    df = spark.createDataFrame(chain + hub + odd, "src long, dst long")
    got = {r.node: r.cluster for r in clusters.component_labels(df).collect()}
    assert len(got) == 200 + 301 + 1 + 2
    assert {got[i] for i in range(1, 201)} == {1}
    assert {got[i] for i in [*range(1000, 1300), 5000]} == {1000}
    assert got[7000] == 7000 and got[8001] == 8000


def test_components_of_no_edges(spark):
    df = spark.createDataFrame([], "src long, dst long")
    assert clusters.component_labels(df).count() == 0


def test_missing_pages_are_fetched_once_and_failures_end_nothing(spark, tmp_path):
    lookups = spark.createDataFrame(
        [("ice", "1", "<html>"), ("ice", "2", ""), ("ice", "3", None), ("ice", "3", None), ("rc", "4", None), ("name", "5", None)],
        "search_type string, query string, html string",
    )
    calls = tmp_path / "calls"
    calls.mkdir()

    def fetch(search_type, query):
        # "x" fails when the same lookup is fetched again.
        (calls / query).open("x").close()
        if query == "4":
            raise TimeoutError
        return None if query == "5" else f"page of {search_type} {query}"

    fetched, pages = enrich.fetch_missing_pages(lookups, fetch, str(tmp_path / "fetched"))
    found = ("ice", "3", "page of ice 3")
    assert {tuple(r) for r in fetched.collect()} == {(*found, "found"), ("rc", "4", None, "failed"), ("name", "5", None, "nothing")}
    assert [tuple(r) for r in pages.collect()] == [found]


def test_picked_card_fills_the_client(spark):
    columns = "numero_personne_host string, raison_sociale string, sigle string, rc_and_ct string, ice string"
    clients = spark.createDataFrame([("1", "atlas & co", None, "old", None), ("2", "atlas", "a", None, "001122334455667"), ("3", None, None, None, "")], columns)
    pages = spark.createDataFrame([("rc", "old", PAGE), ("ice", "001122334455667", PAGE)], "search_type string, query string, html string")
    replaced = {r.numero_personne_host: r for r in enrich.enrich_clients(clients, pages).collect()}
    kept = {r.numero_personne_host: r for r in enrich.enrich_clients(clients, pages, overwrite=False).collect()}
    assert (replaced["1"].ice, replaced["1"].rc_and_ct) == ("001122334455667", "4455")
    assert (kept["1"].ice, kept["1"].rc_and_ct) == (None, "old")
    for one in (replaced["1"], kept["1"], kept["2"]):
        assert (one.legal_form_and_capital, one.activity, one.address) == ("SARL au capital de 100 000 DH", "Commerce de gros", "12, Rue des Oliviers, Fes")
        assert one.pick == "first"
    assert (replaced["3"].ice, replaced["3"].activity, replaced["3"].pick) == ("", None, None)
