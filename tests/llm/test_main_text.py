"""Main text of pages whatever elements hold it, and its marginals against all states of small trees."""

from __future__ import annotations

import itertools
import math
import re

import pytest

from orderlens.llm import main_text

SWAPS = {
    "a div": lambda h: re.sub(r"<(/?)article\b", r"<\1div", h),
    "a section": lambda h: re.sub(r"<(/?)article\b", r"<\1section", h),
    "paragraphs in div": lambda h: re.sub(r"(?s)<article.*</article>", lambda m: re.sub(r"<(/?)p\b", r"<\1div", m[0]), h),
    "no head and body": lambda h: re.sub(r"(?s)<head>.*?</head>|</?body[^>]*>", "", h),
}


@pytest.mark.parametrize("swap", SWAPS)
def test_other_elements_give_the_same_text(spark, data_dir, swap):
    pages = [r.html for r in spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").select("html").collect()]
    same = sum(main_text.main_text(SWAPS[swap](h)) == main_text.main_text(h) for h in pages)
    assert same >= 0.98 * len(pages)


def test_a_page_of_headings_and_paragraphs_only():
    page = "<h1>Title of it</h1><p>" + "One more sentence of the story. " * 9 + "</p><p>" + "And the last one of them all. " * 9 + "</p>"
    assert main_text.main_text(page).count("\n") == 2


@pytest.mark.parametrize("page", [
    "<nav><a>Home</a></nav><div><p>A sentence that is long enough to count.</p></div>",
    "<article><h1>Title</h1><p>Text here.</p></article>",
    "<div class='sidebar'>x<p>y</p></div><p>Only a short one.</p>",
])
def test_marginals_equal_the_sum_over_all_states(page):
    tree = main_text.PageTree(page)
    found = main_text.marginals(tree.parents, tree.features, tree.texts)
    of_text, prior, of_element = main_text.trained()
    n = len(tree.parents)
    weight = [[0.0, 0.0] for _ in range(n)]
    for states in itertools.product((False, True), repeat=n):
        w = math.exp(prior[False]) if states[0] else 1.0
        for i in range(1, n):
            parent, own = states[tree.parents[i]], tree.features[i]
            if tree.texts[i]:
                chance = 1 - 1e-6 if parent else 1e-6
                w *= math.exp(sum(of_text.get(f, 0.0) for f in own)) if states[i] else 1.0
            else:
                chance = 1 / (1 + math.exp(-(prior[parent] + sum(of_element[parent].get(f, 0.0) for f in own))))
            w *= chance if states[i] else 1 - chance
        for i in range(n):
            weight[i][states[i]] += w
    assert found == pytest.approx([math.log(yes / no) for no, yes in weight], abs=1e-6)
