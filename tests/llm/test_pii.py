"""Personal data: the rules against plain regular expressions, and what the field adds.

All addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import random
import re

from firmlink.llm import pii

SCHEMA = "doc_id long, text string, spans string, id int, kind string"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            if kind == "card":
                total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
                if not 16 <= len(digits) <= 19 or total % 10:
                    continue
            out.append((kind, *m.span()))
    return out


def test_rules_equal_plain_patterns():
    rnd = random.Random(12)
    pool = ["a", "b.c", "@", ".", "-", "+", " ", "1", "22", "255", "256", "(", ")", "é", "x@y.zz", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "\n", "_", "%"]
    texts = ["".join(rnd.choice(pool) for _ in range(rnd.randint(0, 30))) for _ in range(4000)]
    texts += ["1" * 3000, "1." * 500, "a" * 3000 + "@", "@" * 50, "x@y.zz@a.bb", "000001.2.3.4", "9" * 5000 + ".1.1.1"[:2]]
    for text in texts:
        found = [(pii.KINDS[n.label - 1], n.start, n.end) for n in pii.rule_findings(text)]
        assert found == _plain(text), text


def _training(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(200):
        phone = f"+1 ({rnd.randint(200, 999)}) 555-{rnd.randint(1000, 9999)}"
        card = rnd.choice(["4111111111111111", "5500005555555559", "4012888888881881"])
        number = f"{rnd.randint(10**8, 10**9)}"
        rows.append((i, f"call {phone}{f' or {phone}' * (i % 3 == 0)}, pay {card}, mail ann{i}@example.com from 10.0.0.{i}, order {number}/7", "x", 1, "y"))
    return spark.createDataFrame(rows + [(900, None, "x", 1, "y"), (None, "+1 555 010 9999", "x", 1, "y")], SCHEMA)


def test_repeated_data_is_found_in_other_forms(spark):
    field = pii.train_field(_training(spark))
    texts = {
        1: "call +1 (555) 555-0123 today, yes (555) 555-0123 again",
        7: "+1 (555) 555-0124 10.0.0.7",
        2: "cards 4111111111111111 5500005555555559 and 5500005555555559.",
        3: "order 123456789/7 and 2024-01-15 10 20, no data",
        4: None,
        5: "",
        6: "write ann@example.com, that is ann(at)example.com",
    }
    df = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end], s.base) for s in r.spans] for r in pii.find_personal_data(df, field).collect()}
    assert ("phone", "+1 (555) 555-0123", True) in found[1] and ("phone", "(555) 555-0123", False) in found[1]
    assert found[2] == [("card", "4111111111111111", False), ("card", "5500005555555559", False), ("card", "5500005555555559", True)]
    assert found[3] == [] and found[4] == [] and found[5] == []
    assert ("email", "ann(at)example.com", False) in found[6] and ("phone", "+1 (555) 555-0124", False) in found[7]
    masked = {r.doc_id: r for r in pii.mask_documents(df, field).collect()}
    assert masked[1].text == "call [PHONE] today, yes [PHONE] again"
    assert masked[4].text is None and masked[3].text == texts[3] and masked[1].kind == "y"


def test_tokens_late_in_a_document_are_learned_from(spark):
    orders = " ".join(f"order {123456789 + i}/7," for i in range(250))
    late = _training(spark).selectExpr("doc_id", f"'{orders} ' || text text")
    plus, email, phone = 6, pii.KINDS.index("email") + 1, pii.KINDS.index("phone") + 1
    weights = pii.train_field(late).weights
    assert weights[plus, phone] > weights[plus, email]


def test_no_documents_and_nothing_to_learn(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert pii.train_field(empty) is None
    assert pii.find_personal_data(empty, None).count() == 0
