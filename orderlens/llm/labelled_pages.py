"""Small hand-labelled pages on which the main-text model is trained.

The pages are made up.  An element with the attribute ``main`` belongs to the article and
so do all elements in it, down to one with the attribute ``rest``.  ``$w``, ``$s`` and
``$p`` stand for a word, a sentence and a paragraph of filler.
"""

import re

PAGES = (
    "<html><body><nav><ul><li><a>$w</a><li><a>$w</a><li><a>$w</a></ul></nav><div class='ad'>$s</div>"
    "<article main><h1>$s</h1><p>$p</p><p>$p</p><p>$s</p></article><footer>$s</footer></body></html>",
    "<html><body><header><h1>$w</h1><div class='menu'><a>$w</a><a>$w</a></div></header><main><article main><h1>$s</h1>"
    "<p>$p<blockquote>$p</blockquote><h2>$w</h2><ul><li>$s<li>$s</ul><p>$s</article></main>"
    "<aside class='sidebar'><h3>$w</h3><ul><li><a>$s</a><li><a>$s</a></ul></aside><footer><p>$s</p></footer></body></html>",
    "<html><body><div class='cookie notice banner'><p>$s</p><form><button>$w</button></form></div><div id='header'><a>$w</a></div>"
    "<div class='content' main><h1>$s</h1><p>$p</p><pre>$s</pre><p>$p</p><div class='ads advert' rest>$s</div><p>$p</p></div>"
    "<section class='comments'><h2>$w</h2><div class='comment'><p>$s</p></div><div class='comment'><p>$p</p></div></section>"
    "<div id='footer'><p>$s</p></div></body></html>",
    "<html><body><ul class='navigation'><li><a>$w</a><li><a>$w</a></ul><div class='post article entry' main><h2>$s</h2><p>$s</p>"
    "<table><tr><th>$w<th>$w<tr><td>$w<td>$s</table><ol><li>$p<li>$s</ol><div class='share social' rest><a>$w</a><a>$w</a></div></div>"
    "<div id='comments' class='discussion replies'><ul><li>$s<li>$p</ul><form><label>$w</label></form></div>"
    "<div class='related links'><a>$s</a><a>$s</a></div></body></html>",
    "<html><body><p main>$p</p><p main>$s</p><h2 main>$w</h2><p main>$p</p><form><p>$s</p></form><footer>$w</footer></body></html>",
    "<html><body><header><nav><a>$w</a><a>$w</a></nav></header><div class='alert warning notice'>$s</div><main main><header><h1>$s</h1></header>"
    "<section><h2>$s</h2><p>$p</p><figure><figcaption>$s</figcaption></figure></section><section><p>$p</p><dl><dt>$w<dd>$s</dl></section>"
    "<aside rest><p>$p</p></aside><div class='newsletter subscribe signup' rest><p>$s</p></div></main>"
    "<div class='promo sponsored advertisement'><p>$s</p></div><footer><ul><li><a>$w</a></ul><p>$s</p></footer></body></html>",
    "<html><body><div class='container'><div class='breadcrumb'><a>$w</a><a>$w</a></div><div class='text body story' main>"
    "<p>$p</p><p>$s</p><p>$p</p></div><div class='side widget'><h3>$w</h3><p>$s</p></div></div><div class='popup modal consent'>$p</div>"
    "<div class='copyright legal'>$s</div></body></html>",
    "<html><body><header>$s<p>$s</p></header><main main><h1>$w</h1><p>$s</p><p>$p</p></main><section id='comments'><h3>$w</h3><p>$p</p><p>$s</p>"
    "<p>$p</p></section><aside><p>$p</p><p>$s</p></aside><form><p>$s</p><p>$s</p></form><footer><p>$s</p><p>$p</p></footer></body></html>",
    "<html><body><div class='header'><p>$s</p><p>$s</p></div><div class='wrapper'><div class='sidebar'><p>$p</p><p>$s</p></div>"
    "<div class='article' main><p>$s</p><p>$s</p><p>$p</p><div class='comment' rest><p>$p</p><p>$s</p><p>$p</p></div></div></div>"
    "<div class='notice'><p>$s</p><p>$p</p></div><div class='footer'><p>$s</p></div></body></html>",
    "<h1 main>$s</h1><p main>$p</p><p main>$p</p>",
    "<body><nav><a>$w</a></nav><h1 main>$s</h1><p main>$p</p><p main>$s</p><p main>$p</p><footer>$s</footer><footer><p>$s</p></footer></body>",
)


def varied_pages() -> list[str]:
    """The labelled pages, and each with its article in an unnamed ``div`` or ``section`` and paragraphs in ``div``.

    What surrounds an article keeps its tags and names, as it does on pages whose authors gave
    the article none.
    """
    out = []
    for page in PAGES:
        out.append(page)
        for tag in ("div", "section"):
            bare = re.sub(r"<(?:article|main|div)(?: class='[^']*')? main>", f"<{tag} main>", page)
            bare = bare.replace("</article>", f"</{tag}>").replace("</main>", f"</{tag}>")
            out.append(bare)
            if bare.count("<p>") == bare.count("</p>"):
                out.append(bare.replace("<p>", "<div>").replace("</p>", "</div>"))
    return out
