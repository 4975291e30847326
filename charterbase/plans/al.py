"""Alabama detail pages: general fields, parties, transactions and scanned documents.

One parsing pass per page returns every section; the jobs below explode them.
The page is a two-column label/value table headed by the entity name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from charterbase.functions.arrow import map_pages
from charterbase.functions.html import parse_html, row_cells
from charterbase.plans.common import dedupe, pages_of

# The general labels, in output order.
GENERAL_LABELS = [
    "Entity ID Number", "Entity Type", "Principal Address", "Principal Mailing Address",
    "Status", "Merged Date", "Merged Into", "Place of Formation", "Formation Date",
    "Qualify Date", "Registered Agent Name", "Registered Office Street Address",
    "Registered Office Mailing Address", "Nature of Business", "Doing Business in AL Since",
    "Capital Authorized", "Capital Paid In",
]
ROLES = ["Organizer", "Member", "Director", "Incorporator"]
DOCUMENT_LABEL = "Document Date / Type / Pages"


def snake(label: str) -> str:
    out, prev = [], "_"
    for ch in label.lower():
        if ch.isalnum():
            out.append(ch)
            prev = ch
        elif prev != "_":
            out.append("_")
            prev = "_"
    return "".join(out).strip("_")


GENERAL_COLUMNS = [snake(label) for label in GENERAL_LABELS]

PARTY = StructType([
    StructField("role", StringType()), StructField("pos", IntegerType()), StructField("name", StringType()),
    StructField("street_address", StringType()), StructField("mailing_address", StringType()),
])
TRANSACTION = StructType([
    StructField("date", StringType()), StructField("label", StringType()), StructField("value", StringType()),
])
PAGE = StructType(
    [StructField("entity_name", StringType())]
    + [StructField(c, StringType()) for c in GENERAL_COLUMNS]
    + [
        StructField("parties", ArrayType(PARTY)),
        StructField("parse_error", BooleanType()),
        StructField("transactions", ArrayType(TRANSACTION)),
        StructField("documents", ArrayType(StringType())),
    ]
)


def _sq(node):
    return " ".join(node.text().split()) if node is not None else ""


def parse_al_detail(body):
    root = parse_html(body)
    head = None
    for thead in root.find_all("thead"):
        head = thead.find("td", cls="aiSosDetailHead")
        if head is not None:
            break
    name = head.trimmed() if head is not None else ""
    if not name:
        return None
    rows = root.find_all("tr")
    grid = [row_cells(r, ("td",)) for r in rows]
    out = {"entity_name": name}
    for label, col in zip(GENERAL_LABELS, GENERAL_COLUMNS):
        value = ""
        for cells in grid:
            if cells and cells[0].trimmed() == label:
                value = cells[1].trimmed() if len(cells) > 1 else ""
                break
        out[col] = value

    def values_of(label):
        vals = []
        for cells in grid:
            for i, c in enumerate(cells):
                if c.trimmed() == label and i + 1 < len(cells):
                    vals.append(_sq(cells[i + 1]))
        return vals

    parties, error = [], False
    for role in ROLES:
        names = values_of(f"{role} Name")
        streets = values_of(f"{role} Street Address")
        mails = values_of(f"{role} Mailing Address")
        if not names:
            parties.append({"role": role, "pos": 0, "name": "", "street_address": "", "mailing_address": ""})
            continue
        if len(streets) < len(names) or len(mails) < len(names):
            error = True
            break
        for i, n in enumerate(names):
            parties.append({"role": role, "pos": i, "name": n, "street_address": streets[i],
                            "mailing_address": mails[i]})
    out["parties"] = [] if error else parties
    out["parse_error"] = error

    transactions = []
    for ri, cells in enumerate(grid):
        for i, c in enumerate(cells):
            if c.trimmed() != "Transaction Date" or i + 1 >= len(cells):
                continue
            date = _sq(cells[i + 1])
            nxt = grid[ri + 1] if ri + 1 < len(grid) else []
            desc = next((k for k, cell in enumerate(nxt) if cell.has_class("aiSosDetailDesc")), None)
            if desc is None:
                continue
            value = _sq(nxt[desc + 1]) if desc + 1 < len(nxt) else ""
            transactions.append({"date": date, "label": _sq(nxt[desc]), "value": value})
    out["transactions"] = transactions
    out["documents"] = values_of(DOCUMENT_LABEL)
    return out


def al_pages(captures: DataFrame) -> DataFrame:
    """Parsed AL detail pages that carry an entity name; one row per distinct capture."""
    pages = pages_of(captures, "al", "detail")
    parsed = map_pages(pages, parse_al_detail, PAGE, keep=("capture_id", "entity_key"))
    return dedupe(parsed.filter(F.col("page").isNotNull()), ["capture_id"])


def al_general(captures: DataFrame) -> DataFrame:
    p = al_pages(captures)
    return p.select("capture_id", "entity_key", "page.entity_name", *[f"page.{c}" for c in GENERAL_COLUMNS])


def al_parties(captures: DataFrame) -> DataFrame:
    p = al_pages(captures)
    good = p.filter(~F.col("page.parse_error")).select("capture_id", F.explode("page.parties").alias("p")).select(
        "capture_id", "p.role", "p.pos", "p.name", "p.street_address", "p.mailing_address",
        F.lit(False).alias("parse_error"),
    )
    bad = p.filter(F.col("page.parse_error")).select(
        "capture_id", F.lit(None).cast("string").alias("role"), F.lit(0).alias("pos"),
        *[F.lit(None).cast("string").alias(c) for c in ("name", "street_address", "mailing_address")],
        F.lit(True).alias("parse_error"),
    )
    return good.unionByName(bad)


def al_transactions(captures: DataFrame) -> DataFrame:
    p = al_pages(captures)
    ex = p.select("capture_id", F.posexplode("page.transactions").alias("pos", "t"))
    return ex.select("capture_id", F.col("pos").cast("int").alias("pos"), "t.date", "t.label", "t.value")


def al_documents(captures: DataFrame) -> DataFrame:
    p = al_pages(captures)
    docs = F.when(F.size("page.documents") > 0, F.col("page.documents")).otherwise(F.array(F.lit("")))
    ex = p.select("capture_id", F.posexplode(docs).alias("pos", "description"))
    return ex.select("capture_id", F.col("pos").cast("int").alias("pos"), "description")
