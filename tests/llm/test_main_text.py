import random
import re

from matchframe.llm import main_text as mt


def page(r, i):
    """A made-up page and the text of its article."""
    def words(n):
        return " ".join("".join(r.choices("abcdeino", k=r.randint(2, 8))) for _ in range(n)).capitalize() + "."
    paragraphs = [words(r.randint(1, 60)) for _ in range(r.randint(1, 7))]
    title = words(6)
    links = "".join(f"<li><a href='/{k}'>{words(1)}</a></li>" for k in range(5))
    around = r.choice(["<aside><p>{}</p></aside>", '<div class="comments"><p>{}</p><p>{}</p></div>', '<div id="cookie-notice">{}</div>'])
    html = (f"<!DOCTYPE html><html><head><title>T{i}</title><style>p{{}}</style><script>var t='</p>';</script></head><body>"
            f"<nav><ul>{links}</ul></nav><div class=ad>{words(9)}</div><article><h1>{title}</h1>"
            + "".join(f"<p>{p}</p>" for p in paragraphs) + around.format(words(30), words(20))
            + f"</article><form><p>{words(5)}</p></form><footer>&copy; {words(8)}</footer></body></html>")
    return html, "\n".join([title, *paragraphs])


def test_learned_trees_find_the_article(spark):
    r = random.Random(5)
    pages = [page(r, i) for i in range(300)]
    frame = spark.createDataFrame([(i, "u", h, "x") for i, (h, _) in enumerate(pages)] + [(None, None, None, "x"), (-1, "u", "", "x")],
                                  "page_id long, url string, html string, text string")
    trees = mt.fit(frame)
    got = {x.page_id: x for x in mt.main_text(frame, trees).collect()}
    assert sum(got[i].text == t for i, (_, t) in enumerate(pages)) >= 294
    assert got[None].text == "" and got[-1].n_chars == 0
    assert mt.fit(frame.limit(0)) == [] and mt.main_text(frame.limit(0), trees).count() == 0


def test_blocks_references_and_broken_markup():
    html = ("<body><p><b>One &amp;  two<br>three<p>Fo<i>ur</i>\n&copy; &#233;</p><div>a<div>b</div>c</div><ul><li>x<li>y</ul>"
            "<script>no</script><![foo[x]]><p hidden>no</p><table><tr><td>1<td>2</table><p>end")
    assert mt.extract([html], [])[0] == "One & two three\nFour © é\na\nb\nc\nx\ny\n1\n2\nend"
    assert mt.extract(["plain  text < b", None], []) == ["plain text < b", ""]


def test_forms_are_containers():
    story = "The river rose again. " * 8
    html = (f"<body><form id=f><input type=hidden value=x><label>Find</label><select><option>One</select><div><p>{story}</p>"
            "<form><p>Inner</p></form></div></form><form><a href=/>Go</a> Search the site <button>Go</button></form><p>End</body>")
    assert mt.extract([html], [])[0] == f"{story.strip()}\nInner\nEnd"
    assert mt.extract(["<form><h1>Short</h1><p>News."], [])[0] == "Short\nNews."


def test_articles_within_a_form_are_found(spark):
    r = random.Random(6)
    pages = [page(r, i) for i in range(300)]
    trees = mt.fit(spark.createDataFrame([(h,) for h, _ in pages], "html string"))
    wrapped = [re.sub("<form>.*?</form>", "", h).replace("<body>", "<body><form method=post>").replace("</body>", "</form></body>")
               for h, _ in pages]
    assert sum(a == t for a, (_, t) in zip(mt.extract(wrapped, trees), pages)) >= 294


def test_a_dropped_element_has_nothing_kept_below():
    nodes = mt.parse("<div><p>a</p><section><p>b</p><p>c</p></section></div>")
    odds = mt.np.array([1.0, 1.0, 2.0, -5.0, 1.0, 1.0])
    assert mt.decode(nodes, odds) == [True, True, True, False, False, False]
