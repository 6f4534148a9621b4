"""Comments go and short list items stay, inside an article or not. All pages are made up for the test."""

from __future__ import annotations

import random

import pytest

from tavola.llm.main_text import fit_tagger, labelled_pages


@pytest.mark.parametrize("seed", range(4))
def test_comments_and_list_items(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeilmnorstu", k=rng.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n)) + "."

    def page(i):
        body = "".join(f"<p>{prose(30)}</p>" for _ in range(4))
        return f"<nav><a>{prose(2)}</a></nav><article><h1>{prose(5)}</h1>{body}</article><footer>&copy; {i}</footer>"

    tagger = fit_tagger(labelled_pages([page(i) for i in range(300)]))
    for _ in range(50):
        a, b, item, comment = prose(30), prose(25), rng.choice(words), f'<div class="comments"><p>{prose(rng.randint(4, 30))}</p></div>'
        text = f"<h1>Tea</h1><p>{a}</p><ul><li>{item}</li><li>{item}</li></ul><p>{b}</p>"
        want = f"Tea\n{a}\n{item}\n{item}\n{b}"
        for html in (f"<article>{text}{comment}</article>", f"<article>{text}</article>{comment}", f'<div class="post">{text}</div>{comment}'):
            assert tagger.extract(f'<div class="menu"><a>Home</a></div>{html}<footer>&copy; us</footer>') == want
