"""Main texts of long pages, of pages left open, and of articles with a header."""

import itertools
import random

from netgauge.llm.page_text import content_side, main_text


def test_cut_of_chains_and_siblings_matches_all_labellings():
    random.seed(5)
    for _ in range(150):
        n = random.randint(1, 9)
        odds = [random.choice([0.0, 0.3, -0.3, -0.6, round(random.uniform(-1.5, 1.5), 2)]) for _ in range(n)]
        edges = {(i, i + 1): 0.2 for i in range(n - 1)}
        for _ in range(n // 2):
            a, b = sorted(random.sample(range(n), 2))
            edges[a, b] = edges.get((a, b), 0.0) + random.choice([0.4, 0.6])

        def cost(side):
            own = sum(-o if s else o for o, s in zip(odds, side)) / 2
            return own + sum(c for (a, b), c in edges.items() if side[a] != side[b])

        best = min(cost(side) for side in itertools.product([False, True], repeat=n))
        assert abs(cost(content_side(odds, edges)) - best) < 1e-9, (odds, edges)


def test_page_of_many_blocks_keeps_its_paragraphs():
    long = "stone " * 40
    page = "<table>" + "<tr><td>one two</td></tr>" * 30_000 + f"</table><div><p>{long}</p><p>{long}</p></div>" + "<ul><li>ab</li></ul>" * 5
    assert main_text(page).split("\n")[:2][-1] == long.strip()
    assert main_text(page).count("stone") == 80


def test_page_left_open_is_read_once():
    assert main_text("<article><p>Some text here.</p></article>" + "<a x" * 50_000).startswith("Some text here.")
    assert main_text("<article><p>Kept text.</p><!-- note > more") == "Kept text."
    assert main_text("<article><p>Kept text.</p><!-- note") == "Kept text."
    assert main_text("<article><p>Kept text.</p><script>if (a > b) run(") == "Kept text."
    assert main_text("<article><p>Kept text.</p><script>x</script>tail") == "Kept text.\ntail"
    assert main_text("<article>" + "<div>Deep text here." * 3_000) == "\n".join(["Deep text here."] * 3_000)


def test_header_of_an_article_holds_its_headline():
    body = "<p>" + "word " * 30 + "</p>"
    page = "<header><h1>Site name</h1></header><article><header class='entry-header'><h1>Headline</h1></header>" + body + "</article>"
    assert main_text(page).split("\n")[0] == "Headline"
    shared = page.replace("entry-header", "share header")
    assert main_text(shared) == ("word " * 30).strip()
