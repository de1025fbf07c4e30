"""Personal data against a plain search, and terms that reveal it.

All names, addresses and numbers are made up for the tests.
"""

import re

from starforge.llm.disclosure import personal_data, sanitised


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
]

ODD = [
    "", None, "a@b.com_x@y.z", "a@b.c.d@e.f g@h", "1.2.3.4.5.6.7.8 300.1.1.1 001.02.3.255 1.2.3", "é 1.2.3.4 😀 me@x.org.",
    "4111 1111-1111 1111 and 4111111111111112, 41111111111111111111", "+1 (017) 555-7713 +12 +1234567890123456 ++49-30-1234567",
    "x" * 50_000 + "@", "1 " * 20_000, "a.b@c" + ".d" * 5_000, "+1" + " " * 20_000, "4111111111111111" * 3,
]


def spans(rows):
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in rows}


def test_entities_equal_a_plain_search(spark, documents):
    rows = list(enumerate(ODD))
    want = {i: [(kind, m.start(), m.end()) for kind, form, valid in PLAIN for m in re.finditer(form, text or "") if valid(m[0])]
            for i, text in rows}
    assert spans(personal_data(documents(rows)).collect()) == want
    assert personal_data(documents(rows).filter("false")).count() == 0


def test_terms_that_stand_only_with_an_entity_are_found_elsewhere(documents):
    words = ["apple", "river", "stone", "cloud", "tiger", "green", "paper", "table", "music", "lemon"]
    rows = [(i, f"{w} {words[i - 1]} zorro77 wrote from mail to zorro@site.org about {words[i - 3]} {words[i - 5]} today")
            for i, w in enumerate(words)]
    rows += [(20 + i, f"mail about {w} from today wrote nothing {words[i % 10 - 2]}") for i, w in enumerate(words * 20)]
    rows += [(999, "Zorro77 was seen again"), (999, "another text"), (999, "another text")]
    docs = documents(rows)
    got = personal_data(docs).collect()
    found = [(r.doc_id, [s.value for s in r.spans if s.kind == "term"]) for r in got]
    assert all(terms == (["zorro77"] if doc_id < 10 else []) for doc_id, terms in found if doc_id != 999)
    assert sorted(terms for doc_id, terms in found if doc_id == 999) == [[], [], ["Zorro77"]]
    clean = [r.text for r in sanitised(docs.withColumnRenamed("lang", "spans")).collect()]
    assert len(clean) == len(rows) and not any("zorro" in t.lower() and "77" in t or "site.org" in t for t in clean)
    assert clean.count("another text") == 2 and sum("<email>" in t for t in clean) == 10


def test_copies_of_a_passage_prove_nothing(documents):
    rows = [(i, "the quick heron77 called heron@site.org in the evening") for i in range(40)]
    rows += [(100 + i, "nothing here") for i in range(40)]
    assert all(s.kind == "email" for r in personal_data(documents(rows)).collect() for s in r.spans)
