from collections import defaultdict

from pyspark.sql import Row

from quakeline.llm.line_dedup import drop_boilerplate
from quakeline.llm.preference import format_preferences


def test_boilerplate_lines_go_by_site(spark):
    rows = [(i, f"own {i}\nmenu\n\nshared {i % 2}", "a", None) for i in range(20)]
    rows += [(100 + i, f"other {i}\nmenu", "b", 1) for i in range(4)]
    rows += [(200 + i, "a copied\npage of its own", "a", 2) for i in range(30)]
    rows += [(300, None, "a", 3), (301, "", "a", 3), (302, "menu", None, 3), (303, "menu", "a", 3), (304, "shared 0\r", "a", 3)]
    schema = "doc_id long, text string, site string, lines int"
    docs = spark.createDataFrame(rows, schema).repartition(3)
    found = drop_boilerplate(docs, "site", "text", ratio=0.5, least_pages=5)
    assert found.columns == docs.columns
    found = {r.doc_id: r for r in found.collect()}
    assert len(found) == len(rows)

    # the same rule over plain Python sets
    pages, holds = defaultdict(set), defaultdict(set)
    for _, text, site, _ in rows:
        if text is not None and site is not None:
            pages[site].add(text)
            for line in text.split("\n"):
                holds[site, line].add(text)
    bad = {k for k, v in holds.items() if k[1].strip() and len(v) >= 5 and len(v) > 0.5 * len(pages[k[0]])}
    assert bad == {("a", "menu")}
    whole = [r for r in rows if r[2] == "a" and "menu" in (r[1] or "").split("\n") and "menu" in found[r[0]].text.split("\n")]
    assert len({r[1] for r in whole}) == 1  # one page text keeps the line
    for i, text, site, lines in rows:
        keeps = text is None or (i, text, site, lines) in whole
        want = text if keeps else "\n".join(x for x in text.split("\n") if (site, x) not in bad)
        assert (found[i].text, found[i].lines) == (want, lines)


def test_boilerplate_of_an_empty_table(spark):
    assert drop_boilerplate(spark.createDataFrame([], "site string, text string"), "site", "text").collect() == []


def test_preferences_share_one_prompt(spark):
    # chat turns made up for the test
    turn = "array<struct<role:string,text:string>>"
    u, a, b, s = ("user", "Hi"), ("assistant", "Yes"), ("assistant", "No"), ("system", None)
    rows = [
        (1, [s, u, a, u], [s, u, b], "x"),
        (2, [u, a], [u, a], "x"),
        (3, [u, a, u, b], [u, a], "x"),
        (4, [a], [b], "x"),
        (5, None, [u], "x"),
        (6, [], [], "x"),
        (7, [(None, "Hi"), a], [(None, "Hi"), b], "x"),
    ]
    pairs = spark.createDataFrame(rows, f"id int, chosen {turn}, no {turn}, prompt string")
    found = {r.id: r for r in format_preferences(pairs, "chosen", "no").collect()}
    text = lambda t: f"<|{t[0] or ''}|>\n{t[1] or ''}<|end|>\n"
    for i, chosen, rejected, _ in rows:
        n = 0
        while n < min(len(chosen or []), len(rejected or [])) and chosen[n] == rejected[n]:
            n += 1
        want = [[Row(text=text(t), trained=t[0] == "assistant") for t in (side or [])[n:]] for side in (chosen, rejected)]
        assert (found[i].shared_turns, found[i].prompt) == (n, "".join(map(text, (chosen or [])[:n])))
        assert [found[i].chosen, found[i].rejected] == want
