"""Corpus operators against brute-force readings, with NULL, empty, repeated and very long texts.

All texts, addresses and credentials below are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tavola.llm.decontamination import Pattern, benchmark_matches, without_benchmark
from tavola.llm.fuzzy_lines import without_repeated_lines
from tavola.llm.licences import LICENCES, licence_scan
from tavola.llm.main_text import fit_tagger, labelled_pages
from tavola.llm.near_duplicates import linked_values, near_duplicates, one_per_group
from tavola.llm.packing import Limits, pack
from tavola.llm.quality import judged, learn_rules
from tavola.llm.secrets import secret_digests
from tavola.llm.toxicity import ToxicityModel, fit_toxicity
from tavola.llm.url_filter import UrlRule, judged_urls

RNG = random.Random(3)
WORDS = ["".join(RNG.choices("abcdeilmnorstu", k=RNG.randint(2, 9))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


def table(spark, texts):
    """Documents with an extra column whose name the operators also use."""
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, value string")


ODD = [None, "", " ", "\n\n", "é", "a b", "a b", prose(30_000)]


def test_linked_fingerprints_equal_brute_force(spark):
    centres = [RNG.getrandbits(64) for _ in range(12)]
    values = {c ^ sum(1 << b for b in RNG.sample(range(64), RNG.randint(0, 5))) for c in centres for _ in range(30)}
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    df = spark.createDataFrame([(v,) for v in signed.values()], "value long")
    got = defaultdict(set)
    for row in linked_values(df, 4).collect():
        got[row["component"]].add(row["value"])
    want, left = set(), set(values)
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            v = todo.pop()
            group.add(signed[v])
            near = {w for w in left if (v ^ w).bit_count() <= 4}
            left -= near
            todo += near
        want.add(frozenset(group))
    assert {frozenset(g) for g in got.values()} == want


def test_near_duplicates_of_odd_rows(spark):
    docs = table(spark, [*ODD, ODD[-1] + " end"])
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4, 5: 5, 6: 5, 7: 7, 8: 7}
    kept = one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 4, 5, 7]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_packing_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "It's 3.5% of ÀÉ, <|endoftext|> naïve…", *[prose(RNG.randint(1, 900)) for _ in range(60)]]
    limits = Limits(tokens=512, segments=4, loss_tokens=512)
    rows = pack(table(spark, texts), path, limits).collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        ids = b"".join(bytes(r["ids"]) for r in sorted(by_doc[i], key=lambda r: r["start"]))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r["offset"])
        total = 0
        for r in pieces:
            assert r["offset"] == total
            total += r["length"]
        assert total <= 512 and total & (total - 1) == 0 and len(pieces) <= 4


def test_edited_benchmark_items_are_found(spark):
    items = [prose(40) for _ in range(20)]
    edited = [t.replace(t.split()[12], "zz", 1).upper() for t in items]
    docs = table(spark, [*ODD, *[prose(60) + ", " + t + "! " + prose(50) for t in edited], prose(500)])
    bench = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_matches(docs, bench).collect()}
    assert found == {(len(ODD) + i, i) for i in range(20)}
    assert without_benchmark(docs, bench).count() == len(ODD) + 1
    assert without_benchmark(docs, bench.limit(0)).count() == docs.count()


def test_documents_without_an_id_are_searched_too(spark):
    item, clean = prose(40), prose(40)
    docs = spark.createDataFrame([(None, item), (None, clean), (1, item), (1, clean)], "doc_id long, text string")
    bench = spark.createDataFrame([(0, item)], "item_id long, text string")
    assert [r["text"] for r in without_benchmark(docs, bench).collect()] == [clean, clean]


def test_bit_parallel_distance_equals_dynamic_programming():
    for _ in range(200):
        p, t = ("".join(RNG.choices("ab ", k=k)) for k in (RNG.randint(1, 25), RNG.randint(0, 50)))
        row = [0] * (len(t) + 1)
        for i, a in enumerate(p, 1):
            new = [i]
            for j, b in enumerate(t, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        assert Pattern(0, p, len(p)).best_match(t)[0] == min(row)


def test_repeated_lines_go_and_the_first_stays(spark):
    line, other = prose(60), prose(12)
    near = line.replace(line.split()[30], line.split()[30] + "x", 1)
    texts = [line + "\n\n" + other, None, "", other.upper() + "\nnew one", near + "\nlast", line]
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in without_repeated_lines(table(spark, texts)).collect()}
    assert got[0] == (texts[0], 0) and got[1] == (None, 0) and got[2] == ("", 0)
    assert got[3] == ("new one", 1) and got[5] == ("", 1)
    assert got[4] == ("last", 1)  # one letter more


def test_rows_without_or_with_the_same_id_lose_only_their_own_lines(spark):
    for doc_id in (None, 7):
        repeated, *own = [prose(20) for _ in range(5)]
        texts = [f"{own[0]}\n{repeated}", f"{own[1]}\n{repeated}", f"{own[2]}\n{own[3]}"]
        docs = spark.createDataFrame([(doc_id, t) for t in texts], "doc_id long, text string")
        left = sorted(r["text"] for r in without_repeated_lines(docs).collect())
        assert left in (sorted([texts[0], own[1], texts[2]]), sorted([own[0], texts[1], texts[2]]))


def test_lines_that_differ_in_white_space_are_equal(spark):
    texts = ["a bc", "a  bc", "\ta\tbc\r", "a\u00a0 bc ", "abc"]
    rows = without_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["removed_lines"] for r in rows] == [0, 1, 1, 1, 0]


def test_near_copies_of_lines_are_found_at_any_length(spark):
    def edited(line, share):
        """The line with up to `share` of its letters in words replaced as a whole, one letter at least."""
        words, left = line.split(), int(len(line) * share)
        for i in RNG.sample(range(len(words)), len(words)):
            if len(words[i]) <= left:
                left -= len(words[i])
                words[i] = "".join(RNG.choices("vwxyz", k=len(words[i])))
        changed = " ".join(words)
        return changed if changed != line else line[:-1] + "z"

    for share, least in ((0.0, 0.99), (0.2, 0.95)):
        lines = [prose(n) for n in (2, 5, 8, 15, 30, 60, 120, 300) for _ in range(40)]
        lines = [t for t in dict.fromkeys(lines) if len(t) >= 5]
        copies = [edited(t, share) for t in lines]
        removed = {r["doc_id"]: r["removed_lines"] for r in without_repeated_lines(table(spark, lines + copies)).collect()}
        # Every copy is within the edit similarity by construction; unlike lines are far below it.
        assert sum(removed[len(lines) + i] for i in range(len(lines))) >= least * len(lines)
        assert sum(removed[i] for i in range(len(lines))) <= 0.01 * len(lines)


def test_text_statistics_and_learned_rules(spark):
    good = [prose(80) for _ in range(150)]
    junk = [" ".join(w + "###" for w in prose(80).split()) for _ in range(60)]
    texts = [*good, *junk, *ODD, "a b c a b c a b\nx\nx"]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(210)], "doc_id long, quality int")
    rows = {r["doc_id"]: r for r in judged(docs, learn_rules(docs, labels)).collect()}
    assert all(rows[i]["kept"] for i in range(150)) and not any(rows[i]["kept"] for i in range(150, 210))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        assert (rows[i]["n_words"], rows[i]["n_repeat_words"]) == (len(words), len(covered))
    assert learn_rules(docs, labels.limit(0)) == []


def test_licence_phrases_and_notices(spark):
    texts = [*ODD[:-1], "Released under the\nMIT License. Under the MIT-License", "CC BY-NC 4.0",
             "Licensed under the GNU General Public License, version 3", "the license of the apache tribe"]
    rows = [r for r in licence_scan(table(spark, texts)).orderBy("doc_id").collect()]
    assert [(r["n_base"], r["first_word"], r["last_word"], r["labels"]) for r in rows[-4:]] == [
        (2, 1, 5, "mit"), (1, 0, 0, "cc-by-nc"), (0, None, None, "gpl"), (0, None, None, "")]
    assert all(r["labels"] == "" and 0 <= r["score"] <= 1 for r in rows[: len(ODD) - 1])


def test_each_notice_of_a_document_is_found(spark):
    mit = next(x.notice for x in LICENCES if x.label == "mit")
    gpl = "licensed under the gnu general public license version 3"
    rows = licence_scan(table(spark, [f"{mit}. {gpl}", *[gpl] * 30])).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == ["gpl,mit", *["gpl"] * 30]


def test_secret_formats_and_random_strings(spark):
    key = "".join(RNG.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789", k=40))
    made = ["token = " + "".join(RNG.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789", k=40)) for _ in range(150)]
    plain = ["_".join(RNG.choices(WORDS, k=5)) + "_identifier" for _ in range(150)]
    texts = [*ODD[:-1], "é token:secret: abcdefghijk", "API_KEY='abcd1234' x", f"see {key} there", *made, *plain]
    rows = [r for r in secret_digests(table(spark, texts)).orderBy("doc_id").collect()]
    n = len(ODD) - 1
    assert rows[n]["n_assign"] == 0 and rows[n + 1]["spans"] == "assign:0:17"
    assert rows[n + 2]["spans"] == "random:4:44"
    assert all(r["spans"].startswith("assign:0:") for r in rows[n + 3 : n + 153])
    assert not any(r["spans"] for r in rows[n + 153 :])


def test_url_rules_and_model(spark):
    urls = [None, "", "no scheme", "HTTP://A.Example.ORG/es/1?x", "http://org", "http://xorg/a"]
    urls += [f"http://{h}.site.org/news/{w}" for h, w in zip(WORDS, WORDS[::-1])]
    urls += [f"http://{h}.spam.com/pills/{w}" for h, w in zip(WORDS, WORDS[::-1])]
    urls += ["http://new.net/pills/abc", "http://new.net/news/abc"]
    rules = [UrlRule("allow", "org"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "spam.com")]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    rows = judged_urls(pages, rules).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"]) for r in rows[:6]] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.example.org", "/es/1", "example.org/es/"),
        ("org", "", None), ("xorg", "/a", None)]
    assert [r["verdict"] for r in rows[-2:]] == ["block", "allow"]


def test_main_text_of_unseen_layouts():
    def page(i):
        body = "".join(f"<p>{prose(30)}.</p>" for _ in range(4))
        return f"<nav><a>{prose(2)}</a></nav><article><h1>{prose(5)}</h1>{body}</article><footer>&copy; {i}</footer>"

    tagger = fit_tagger(labelled_pages([page(i) for i in range(300)]))
    a, b = prose(30) + ".", prose(25) + "."
    html = (f'<div class="menu"><a>Home</a></div><div class="post-content"><h1>Tea &amp; cake</h1><p>{a}<p>{b}</div>'
            f'<div id="comments"><p>{prose(9)}.</p></div><script>var x="</p>";</script>')
    assert tagger.extract(html) == f"Tea & cake\n{a}\n{b}"
    assert tagger.extract(None) == tagger.extract("") == ""


def test_toxicity_from_positive_and_unlabelled_text(spark):
    texts = [prose(60) + (" wretch " if i % 5 == 0 else " ") + prose(20) for i in range(600)]
    docs = table(spark, texts)
    model = fit_toxicity(docs, docs.where("doc_id % 10 = 0").select("doc_id"), prior=0.2)
    assert model.score("you wretch") >= 0.5 > model.score(prose(50)) and model.score(None) < 0.5
    assert fit_toxicity(docs, docs.limit(0).select("doc_id"), prior=0.0) == ToxicityModel()
