"""Identifiers against the plain patterns, and disclosing terms in a small corpus.

All addresses and numbers are made up for the test.
"""

from __future__ import annotations

import random
import re

from sigaudit.llm import pii_sanitiser as pii


def plain_spans(text):
    """The patterns as they are written, without the shortcuts for long texts."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        total = sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for i, d in enumerate(reversed(digits)))
        if 13 <= len(digits) <= 19 and total % 10 == 0:
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_identifiers_match_the_plain_patterns():
    random.seed(9)
    for symbols in ("ab@.-+1", "0123456789.", "0123456789 -", "+0123456789 ().-", "a@b.é"):
        for _ in range(4_000):
            text = "".join(random.choices(symbols, k=random.randint(0, 40)))
            assert pii.find_identifiers(text) == plain_spans(text)
    assert [k for k, *_ in pii.find_identifiers("x@y.org 10.0.0.255, 4111 1111 1111 1111, +49 (30) 123456")] == ["email", "ip", "card", "phone"]


def test_terms_that_disclose_an_identifier(make_docs):
    random.seed(10)
    common = ["the", "of", "and", "with"]
    rows = [(i, " ".join(random.choices(common, k=20)) + f" number {i}") for i in range(60)]
    rows += [(100 + i, f"{' '.join(random.choices(common, k=9))} Quillfeather 4711 ann@example.org the end {i}") for i in range(4)]
    rows += [(200, None), (201, ""), (202, "é " * 60_000 + "bob@example.org"), (100, rows[60][1])]
    found = {row["doc_id"]: row for row in pii.find_personal_data(make_docs(rows)).collect()}
    assert len(found) == len(rows) - 1
    text = dict(rows)[102]
    assert [text[s["start"]:s["end"]] for s in found[102]["spans"]] == ["ann@example.org"]
    assert {text[s["start"]:s["end"]] for s in found[102]["terms"]} == {"Quillfeather", "4711", "end"}
    assert all(not found[i]["terms"] for i in (*range(60), 200, 201, 202)) and len(found[202]["spans"]) == 1
    clean = pii.sanitise(text, [tuple(s) for s in found[102]["spans"] + found[102]["terms"]])
    assert clean.endswith("[removed] [number] [removed] the [removed] 2")


def test_long_runs_of_digits():
    assert pii.find_identifiers("0" * 5_000 + ".1.1.1 and " + "9" * 5_000 + ".1.1.1") == [("ip", 0, 5_006)]


def texts_with_addresses():
    random.seed(11)
    common = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(random.choices(common, k=30))) for i in range(300)]
    rows += [(300, "w1 w2 Rareword ann@example.org w3 w4"), (301, "w1 w5 Marrowby bob@other.example w3"), (302, "w2 Marrowby w5")]
    return rows + [(310 + i, f"w{i} Quillfeather {name}@corp.example w7 Once{i}") for i, name in enumerate(("eve", "joe", "kim", "lee"))]


def removed_terms(make_docs, rows, **settings):
    texts = dict(rows)
    found = pii.find_personal_data(make_docs(rows), **settings).collect()
    return {(row["doc_id"], texts[row["doc_id"]][s["start"]:s["end"]]) for row in found for s in row["terms"]}


def test_terms_that_disclose_what_different_identifiers_share(make_docs):
    rows = texts_with_addresses()
    expected = {(310 + i, "Quillfeather") for i in range(4)}
    assert removed_terms(make_docs, rows) == expected
    # More texts that have nothing to do with it change nothing, nor do copies of a text with an address.
    more = [(1000 + i, f"x{i % 50} y{i % 7} w1") for i in range(3000)] + [(5000 + i, rows[300][1]) for i in range(20)]
    assert removed_terms(make_docs, rows + more) == expected


def test_judged_terms_match_brute_force(make_docs):
    random.seed(14)
    names = [f"n{i}" for i in range(25)]
    # Names 0 to 5 go mostly with the first domain, and so on.
    rows = [(i, " ".join(random.choices(names[i % 4 * 6:][:6], k=3)) + f" {random.choice(names)}" + (f" u{i}@d{i % 4}.example" if i % 5 else "")) for i in range(90)]
    rows += [(100 + i, rows[i][1]) for i in range(0, 30, 4)]
    words = {i: (set(re.findall(r"n\d+", text)), set(re.findall(r"@d\d", text))) for i, text in rows}
    telling = set()
    for name in names:
        using = [i for i in words if name in words[i][0]]
        for domain in ("@d0", "@d1", "@d2", "@d3"):
            both = [i for i in using if domain in words[i][1]]
            if len({dict(rows)[i] for i in both}) >= 2 and len(both) / len(using) > 0.5:
                telling.add(name)
    found = {word for _, word in removed_terms(make_docs, rows, open_bits=1.0, evidence=2)}
    assert 3 < len(telling) < 22 and found & set(names) == telling


def test_disclosing_terms_go_from_every_text(make_docs):
    random.seed(12)
    common = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(random.choices(common, k=30))) for i in range(300)]
    rows += [(300 + i, f"Quillfeather {' '.join(common[i:i + 20])} ann@example.org w3") for i in range(4)]
    rows += [(304, "w1, Quillfeather; w2"), (305, None)]
    found = {row["doc_id"]: row["clean_text"] for row in pii.find_personal_data(make_docs(rows)).collect()}
    expected = {i: text and text.replace("Quillfeather", "[removed]").replace("ann@example.org", "[removed]") for i, text in rows}
    assert found == expected


def test_empty_table(make_docs):
    assert pii.find_personal_data(make_docs([])).collect() == []
