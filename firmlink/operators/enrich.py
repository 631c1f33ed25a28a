"""Directory enrichment of prepared clients from stored result pages.

Each client gets one lookup (its ICE, else its register key, else its name);
each distinct lookup is resolved to one stored page; the page's cards are
parsed on executors; one card is picked per lookup; six card fields are
merged onto the client. Everything is a join or an Arrow-batched Python step
over partitions; nothing is fetched live and nothing goes through the driver.
"""

from __future__ import annotations

import difflib
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from firmlink.operators import cards as card_parser
from firmlink.operators.prepare import CLIENT_ID

CARD_SCHEMA = StructType(
    [
        StructField("search_type", StringType()),
        StructField("query", StringType()),
        StructField("position", IntegerType()),
        StructField("name", StringType()),
        StructField("legal_form_and_capital", StringType()),
        StructField("activity", StringType()),
        StructField("address", StringType()),
        StructField("fields", MapType(StringType(), StringType())),
    ]
)

# Card labels (lower-cased, without colons) that become enrichment columns.
FIELD_LABELS = {
    "identifiant_fiscal": "identifiant fiscal",
    "creation_date": "date de création",
    "status": "état",
}
ICE_LABEL = "ice"
RC_LABEL = "registre du commerce"
NAME_CUTOFF = 0.5

ENRICHED_COLUMNS = (
    CLIENT_ID, "raison_sociale", "sigle", "ice", "rc_and_ct",
    "legal_form_and_capital", "activity", "identifiant_fiscal", "creation_date",
    "status", "address", "pick",
)


def _blank(c: F.Column) -> F.Column:
    return c.isNull() | (c == "")


def _lookup_type() -> F.Column:
    ice, rc, name = F.col("ice"), F.col("rc_and_ct"), F.col("raison_sociale")
    return F.when(~_blank(ice), F.lit("ice")).when(~_blank(rc), F.lit("rc")).when(~_blank(name), F.lit("name"))


def _lookup_query() -> F.Column:
    ice, rc, name = F.col("ice"), F.col("rc_and_ct"), F.col("raison_sociale")
    return F.when(~_blank(ice), ice).when(~_blank(rc), rc).when(~_blank(name), name)


def lookup_keys(clients: DataFrame) -> DataFrame:
    """One (search_type, query) per client row: ICE, else register key, else
    name, each taken as is; both null when the client has none."""
    return clients.select(CLIENT_ID, _lookup_type().alias("search_type"), _lookup_query().alias("query"))


def resolve_lookups(lookups: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per distinct non-null lookup with its stored page (the greatest
    html when a lookup was stored twice), or null html when none is stored."""
    wanted = lookups.where(F.col("search_type").isNotNull()).select("search_type", "query").distinct()
    return wanted.join(_wanted_pages(wanted, pages), ["search_type", "query"], "left")


def _wanted_pages(wanted: DataFrame, pages: DataFrame) -> DataFrame:
    """One page per stored lookup in ``wanted``; other pages are not shuffled further."""
    asked = pages.join(wanted, ["search_type", "query"], "left_semi")
    return asked.groupBy("search_type", "query").agg(F.max("html").alias("html"))


def fetch_missing_pages(resolved: DataFrame, fetch: Callable[[str, str], str | None], folder: str) -> tuple[DataFrame, DataFrame]:
    """Fetch a page for every lookup of ``resolve_lookups`` without one, each exactly once per call.

    ``fetch`` gets search_type and query and runs in tasks. What it returns is the page;
    None means that there is none, and an error is noted and ends nothing. Results are
    written under ``folder`` before they are used. Returns the lookups with html and
    status ('found', 'nothing' or 'failed'), and the found pages with the columns of the
    stored ones, to be added to them.
    """
    def one(search_type: str, query: str) -> tuple[str | None, str]:
        try:
            page = fetch(search_type, query)
        except Exception:  # whatever the caller's function raises concerns this lookup alone
            return None, "failed"
        return page, "nothing" if page is None else "found"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lookups in batches:
            pages = [one(*lookup) for lookup in zip(lookups["search_type"], lookups["query"])]
            yield lookups.assign(html=[p for p, _ in pages], status=[s for _, s in pages])

    spark = resolved.sparkSession
    missing = resolved.where(F.col("html").isNull()).select("search_type", "query").distinct()
    missing.mapInPandas(run, "search_type string, query string, html string, status string").write.parquet(f"{folder}/lookups")
    fetched = spark.read.parquet(f"{folder}/lookups")
    fetched.where("status = 'found'").select("search_type", "query", "html").write.parquet(f"{folder}/pages")
    return fetched, spark.read.parquet(f"{folder}/pages")


def _page_cards(html: str | None) -> list[dict]:
    try:
        return card_parser.extract_cards(html) if isinstance(html, str) and html else []
    except Exception:  # a page that cannot be read has no cards
        return []


def _card_row(search_type: str, query: str, position: int, card: dict) -> tuple:
    return (search_type, query, position, *(card[c] for c in ("name", "legal_form_and_capital", "activity", "address", "fields")))


def _cards_of_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        rows = [
            _card_row(st, q, position, card)
            for st, q, html in zip(pages["search_type"], pages["query"], pages["html"])
            for position, card in enumerate(_page_cards(html))
        ]
        yield pd.DataFrame(rows, columns=CARD_SCHEMA.names)


def extract_cards(pages: DataFrame) -> DataFrame:
    """One row per card per page row, ``position`` counting from 0 in page
    order. Pages without cards, empty or malformed, give no rows."""
    return pages.select("search_type", "query", "html").mapInPandas(_cards_of_pages, CARD_SCHEMA)


def name_ratio(a: str, b: str) -> float:
    """Ratcliff-Obershelp similarity of two texts, both lower-cased."""
    return difflib.SequenceMatcher(None, b.lower(), a.lower(), autojunk=False).ratio()


@pandas_udf(DoubleType())
def _name_ratio_udf(query: pd.Series, name: pd.Series) -> pd.Series:
    return pd.Series([name_ratio(q, n) for q, n in zip(query, name)], dtype="float64")


def pick_card(cards: DataFrame) -> DataFrame:
    """One card per lookup: for name searches the best name with ratio at
    least 0.5 (ties to the greatest name, then lowest position), otherwise
    the first card. Output: search_type, query, position, pick."""
    named = cards.where(
        (F.col("search_type") == "name") & F.col("name").isNotNull() & (F.col("name") != "")
    ).withColumn("ratio", _name_ratio_udf(F.col("query"), F.col("name")))
    best = (
        named.where(F.col("ratio") >= F.lit(NAME_CUTOFF))
        .groupBy("search_type", "query")
        .agg(F.max(F.struct(
            F.col("ratio").alias("r"), F.col("name").alias("nm"), (-F.col("position")).alias("np")
        )).alias("b"))
        .select("search_type", "query", (-F.col("b.np")).cast("int").alias("best_position"))
    )
    first = cards.where(F.col("position") == 0).select("search_type", "query")
    return first.join(best, ["search_type", "query"], "left").select(
        "search_type", "query",
        F.coalesce(F.col("best_position"), F.lit(0)).alias("position"),
        F.when(F.col("best_position").isNotNull(), F.lit("best_name")).otherwise(F.lit("first")).alias("pick"),
    )


def _picked_of_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        rows = []
        for st, q, html in zip(pages["search_type"], pages["query"], pages["html"]):
            cards = _page_cards(html)
            named = [(name_ratio(q, c["name"]), c["name"], -i) for i, c in enumerate(cards) if st == "name" and c["name"]]
            best = max((n for n in named if n[0] >= NAME_CUTOFF), default=None)
            if cards:
                position = -best[2] if best else 0
                rows.append((*_card_row(st, q, position, cards[position]), "best_name" if best else "first"))
        yield pd.DataFrame(rows, columns=[*CARD_SCHEMA.names, "pick"])


def picked_cards(lookups: DataFrame, pages: DataFrame) -> DataFrame:
    """The picked card of every resolved lookup, with all its fields.

    The choice is that of ``pick_card``. All cards of a lookup stand on one
    page, so it is made where the page is parsed, and each page is parsed once.
    """
    wanted = lookups.where(F.col("search_type").isNotNull()).select("search_type", "query").distinct()
    schema = StructType([*CARD_SCHEMA.fields, StructField("pick", StringType())])
    return _wanted_pages(wanted, pages).select("search_type", "query", "html").mapInPandas(_picked_of_pages, schema)


def merge_enrichment(
    clients: DataFrame, picked: DataFrame, overwrite: bool = True
) -> DataFrame:
    """Every client row with six directory fields and ``pick``; with
    ``overwrite`` the card's ICE and register key replace the client's when
    the card has those labels."""
    # Clients without a lookup get keys of their own, which spread them over
    # tasks; no card has such a key.
    nothing = F.concat(F.lit("none "), F.xxhash64(CLIENT_ID, "sigle").cast("string"))
    base = clients.withColumn("search_type", F.coalesce(_lookup_type(), F.lit("none")))
    base = base.withColumn("query", F.coalesce(_lookup_query(), nothing))
    j = base.join(picked.alias("p"), ["search_type", "query"], "left")
    fields = F.col("p.fields")

    def has(label: str) -> F.Column:
        return F.col("p.position").isNotNull() & F.map_contains_key(fields, F.lit(label))

    ice = F.col("ice")
    rc = F.col("rc_and_ct")
    if overwrite:
        ice = F.when(has(ICE_LABEL), F.element_at(fields, F.lit(ICE_LABEL))).otherwise(ice)
        rc = F.when(has(RC_LABEL), F.element_at(fields, F.lit(RC_LABEL))).otherwise(rc)
    return j.select(
        F.col(CLIENT_ID), F.col("raison_sociale"), F.col("sigle"),
        ice.alias("ice"), rc.alias("rc_and_ct"),
        F.col("p.legal_form_and_capital").alias("legal_form_and_capital"),
        F.col("p.activity").alias("activity"),
        *[F.try_element_at(fields, F.lit(lbl)).alias(col) for col, lbl in FIELD_LABELS.items()],
        F.col("p.address").alias("address"),
        F.col("p.pick").alias("pick"),
    )


def enrich_clients(clients: DataFrame, pages: DataFrame, overwrite: bool = True) -> DataFrame:
    """Lookup keys, stored pages, parsed cards, one pick, merged fields.
    Exactly one output row per input client row."""
    return merge_enrichment(clients, picked_cards(lookup_keys(clients), pages), overwrite)
