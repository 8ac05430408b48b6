import re

from rigwatch.llm.personal_data import find_personal_data

# All values are made up for these tests.
TEXTS = [
    "write to Ann.Lee+x@mail.example.com, or é a@b.c_x@d.e now",
    "hosts 10.0.0.255 1.2.3.4.5 256.1.1.1 001.002.003.004 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111 12",
    "call +1 (212) 555-0100 or +44 20. or +123456789012345678",
    "a@b 7 @ + \n ñ+1 22 333 4444\n",
    "x" * 5000 + "@",
    "12 " * 4000,
    "",
    None,
]
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_search(text):
    found = []
    for kind, pattern in BASE.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if {
                "email": True,
                "ip": kind == "ip" and all(int(x) < 256 for x in match[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]:
                found.append((kind, match.start(), match.end()))
    return found


def test_patterns_equal_a_plain_search(spark):
    rows = spark.createDataFrame([(x, "own") for x in TEXTS], "text string, words string")
    found = find_personal_data(rows).collect()
    assert len(found) == len(TEXTS)
    assert {r.text: [(s.kind, s.start, s.end) for s in r.personal_data] for r in found} == {x: plain_search(x) for x in TEXTS}
    clean = {r.text: r.clean_text for r in found}
    assert clean[TEXTS[0]] == "write to <email>, or é <email><email> now"
    assert clean[None] is None
    assert find_personal_data(rows.limit(0)).count() == 0


def test_words_that_reveal_an_entity(spark):
    known = [f"line{'abcdefgh'[i]} Zorro of mail bob@example.com the end" for i in range(8)]
    others = [f"the end of line {i} and more of the text" for i in range(200)]
    rows = spark.createDataFrame([(x,) for x in known + others], "text string")
    found = {r.text: r for r in find_personal_data(rows).collect()}
    assert {s.value for s in found[known[0]].personal_data} == {"bob@example.com", "Zorro", "mail"}
    assert found[known[0]].clean_text == "linea  of  <email> the end"
    assert not any(found[x].personal_data for x in others)


def test_a_name_in_few_lines_or_on_the_line_above_is_found(spark):
    # Names and addresses are made up.
    beside = [f"{'abcd'[i] * 4} Zorro bob@example.com" for i in range(4)]
    above = [f"{'abcd'[i] * 5} text\nQuixana\nann@example.org" for i in range(4)]
    copies = ["Unique joe@example.net"] * 6
    others = [f"some other text of line {i}" for i in range(6000)]
    rows = spark.createDataFrame([(x,) for x in beside + above + copies + others], "text string")
    found = {r.text: {s.value for s in r.personal_data} for r in find_personal_data(rows).where("size(personal_data) > 0").collect()}
    assert all(found[x] == {"bob@example.com", "Zorro"} for x in beside)
    assert all(found[x] == {"ann@example.org", "Quixana"} for x in above)
    assert found[copies[0]] == {"joe@example.net"}
