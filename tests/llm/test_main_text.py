"""Templates and main text of small invented pages."""

import random

from cohortkit.llm.main_text import extract_main_text
from cohortkit.llm.tree_matching import Outline, match_trees

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body><nav><ul><li><a href="/a">menu</a></ul></nav><div class="top-ad">buy</div><div>Welcome to our site</div>
<%s><h1>Title %d</h1><p><b>one &amp;   two %d<br><p>thr<i>ee</i> &eacute;&#33;%d<!-- no --></p><aside>more</aside>
<div id="comments"><p>reader</p></div></%s><form><p>mail</p></form><footer>&copy;</footer></body></html>"""


def page(i, tag="article"):
    return PAGE % (tag, i, i, i, tag)


def texts(spark, *hosts):
    """Main texts of the pages of each host, in order."""
    rows = [(i, f"http://{host}.example/{i}", page) for host, pages in enumerate(hosts) for i, page in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    by_url = {r.url: r.text for r in found}
    return [[by_url[f"http://{host}.example/{i}"] for i in range(len(pages))] for host, pages in enumerate(hosts)]


def most_pairs(a, b):
    """Textbook simple tree matching of (kind, children) trees."""
    if a[0] != b[0]:
        return 0
    table = [[0] * (len(b[1]) + 1) for _ in range(len(a[1]) + 1)]
    for i, x in enumerate(a[1], 1):
        for j, y in enumerate(b[1], 1):
            table[i][j] = max(table[i - 1][j], table[i][j - 1], table[i - 1][j - 1] + most_pairs(x, y))
    return 1 + table[-1][-1]


def test_matching_finds_most_pairs_in_order():
    draw = random.Random(5)

    def grow(depth):
        return draw.randint(1, 2), [grow(depth - 1) for _ in range(draw.randint(0, 4))] if depth else []

    def rows(tree, depth=0):
        yield depth, tree[0], draw.randint(0, 2)
        for x in tree[1]:
            yield from rows(x, depth + 1)

    for _ in range(200):
        a, b = (1, grow(3)[1]), (1, grow(3)[1])
        left, right = Outline(*zip(*rows(a), strict=True)), Outline(*zip(*rows(b), strict=True))
        found = match_trees(left, right)
        pairs = [(i, j) for j, i in enumerate(found) if i >= 0]
        assert len(pairs) == most_pairs(a, b) and pairs == sorted(pairs)
        assert all(left.kind[i] == right.kind[j] and (not j or found[right.parent[j]] == left.parent[i])
                   for i, j in pairs)


def test_equal_texts_are_matched_among_equal_elements():
    a, b = Outline([0, 1, 1], [0, 1, 1], [0, 7, 8]), Outline([0, 1, 1, 1, 1], [0, 1, 1, 1, 1], [0, 5, 7, 6, 8])
    assert match_trees(a, b) == [0, -1, 1, -1, 2]


def test_what_surrounds_the_text_is_left_out(spark):
    alone, few, many = texts(spark, [page(1)], [page(i, "div") for i in range(2)], [page(i, "div") for i in range(4)])
    assert alone == ["Title 1\none & two 1\nthree é!1"]
    # Two pages are too few to tell a template from content.
    assert few[0] == "Welcome to our site\nTitle 0\none & two 0\nthree é!0"
    assert many[3] == "Title 3\none & two 3\nthree é!3"


def test_constant_blocks_inside_an_article_are_left_out(spark):
    book = [f"<article><h1>Title {i}</h1><div class=x{i}>Buy our book</div><p>Story {i}</article>" for i in range(3)]
    notice = ["<article>" + "".join(f"<p>Part {i} {j}" for j in range(i % 4 + 1)) + "<p>All rights are ours</article>"
              for i in range(12)]
    repeated = [f"<article><p>Story {i}<p>{'Said twice' if i < 6 else i}<p>End {i}</article>" for i in range(10)]
    found = texts(spark, book, notice, repeated)
    assert found[0][1] == "Title 1\nStory 1"
    assert found[1] == ["\n".join(f"Part {i} {j}" for j in range(i % 4 + 1)) for i in range(12)]
    assert found[2][0] == "Story 0\nSaid twice\nEnd 0"


def test_no_content_is_lost_beside_or_between_articles(spark):
    parts = "<article><p>First part {0}</article><article><p>Second {0}</article><article class=teaser>x{0}</article>"
    beside = "<div><p>The long story of page {0} goes on</div><article>Card {0}</article>"
    inside = "<main><p>Story {0}</main><article>A card that is longer {0}</article>"
    forms = [parts, beside, inside]
    wanted = ["First part 0\nSecond 0", "The long story of page 0 goes on\nCard 0", "Story 0\nA card that is longer 0"]
    found = texts(spark, *([form.format(i) for i in range(n)] for form in forms for n in (1, 3)))
    assert [x[0] for x in found] == [x for x in wanted for _ in range(2)]


def test_markup_is_read_by_what_it_holds(spark):
    whole = "<form><input><header>Top</header><article><p>Story</article><label>Mail</label><button>Go</button></form>"
    plain = "<form><div><h1>Title</h1><p>Story</div></form><form><p>Sign up</p></form>"
    names = ("<article><p class=social-care>Care<p class='text notice-of-appeal'>Appeal"
             "<div class='wide top-ad'>Buy</div><div id=cookie-bar-2>Cookies</div></article>")
    assert texts(spark, [whole], [plain], [names]) == [["Story"], ["Title\nStory"], ["Care\nAppeal"]]


def test_templates_of_several_layouts_and_large_pages(spark):
    menu = "<div><ul><li>Home<li>News</ul></div>"
    plain = [f"{menu}<div class=text><p>Plain {i} {'long ' * 20_000}</div>" for i in range(3)]
    other = [f"<section>All offers</section><div class=shop><p>Offer {i}</div>" for i in range(9)]
    # What is template in one layout can be content in another.
    third = [f"<section>{'All offers' if i == 1 else i}</section><table><tr><td>Cell {i}</table>" for i in range(30)]
    found, = texts(spark, plain + other + third)
    assert found[0].startswith("Plain 0 long") and found[3] == "Offer 0" and found[13] == "All offers\nCell 1"


def test_every_page_gets_a_row(spark):
    rows = [(i, f"http://a.example/{i}", page(i, "div"), "x") for i in range(12)]
    rows += [(50, None, page(5), None), (51, "http://b.example", None, None), (51, "http://b.example", "", None),
             (None, "nowhere", "<p>a\x00b <", None), (52, "http://a.example/x", "<p>" * 3000 + "deep", None)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    texts = [(r.page_id, r.text) for r in got.collect()]
    assert len(texts) == len(rows) and (3, "Title 3\none & two 3\nthree é!3") in texts
    assert (52, "deep") in texts and texts.count((51, "")) == 2
    assert extract_main_text(got.select("page_id", "url", got.text.alias("html")).limit(0)).count() == 0
