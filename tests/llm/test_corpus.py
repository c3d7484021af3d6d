"""Corpus operators on small tables made for the test, against plain re-computations.

The texts are invented; odd rows are nulls, empty texts, repeated rows and ids, and extra
columns whose names clash with names that the operators use.
"""

from __future__ import annotations

import base64
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from portico.llm import (
    byte_bpe,
    decontamination,
    language,
    ngram_trie,
    page_text,
    quality_model,
    quality_rules,
    simhash,
    token_files,
    url_templates,
)
from portico.llm.common import shared_folder

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghio", k=RANDOM.randint(2, 8))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n))


BASE = prose(300)
TEXTS = [
    (1, BASE), (2, BASE), (3, BASE + " end"), (4, None), (5, ""), (6, " \n\t "), (7, "one"), (8, prose(3000)),
    (8, prose(80)), (9, "  two  spaces \n here  and é ñ 漢字 <|endoftext|> it's 12 "), (None, prose(60)), (10, BASE), (10, BASE),
]


def table(spark, rows=TEXTS):
    docs = [(i, t, "en", 1, "x", 2, True) for i, t in rows]
    return spark.createDataFrame(docs, "doc_id long, text string, lang string, text_hash int, ID_HASH string, n_words int, failed boolean")


def test_fingerprint_groups_match_all_pairs(spark):
    found = simhash.near_duplicate_groups(table(spark)).collect()
    assert len(found) == len(TEXTS)
    prints = [simhash.fingerprint((t or "").encode()) for _, t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= simhash.MAX_DISTANCE:
                    group[i] = group[j] = min(group[i], group[j])
    first = {g: min((TEXTS[k][0] for k in range(len(TEXTS)) if group[k] == g and TEXTS[k][0]), default=None) for g in group}
    want = Counter((TEXTS[k][0], first[g]) for k, g in enumerate(group))
    assert Counter((r.doc_id, r.component_id) for r in found) == want
    kept = simhash.drop_near_duplicates(table(spark))
    assert kept.columns == table(spark).columns
    assert kept.count() == len(set(group))


def test_links_keep_dense_groups_together(spark):
    """All fingerprints within two bits of a centre are one group, with fewer links than pairs."""
    ball = {0} | {1 << i for i in range(64)} | {1 << i | 1 << j for i in range(20) for j in range(i)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in ball]
    links = simhash.near_fingerprints(spark.createDataFrame(signed, "fp long")).collect()
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 4 for a, b in links)
    reached, open_ = {0}, {0}
    while open_:
        open_ = {b for a, b in links if a in open_} | {a for a, b in links if b in open_}
        open_ -= reached
        reached |= open_
    assert len(reached) == len(ball)
    assert len(links) < len(ball) ** 2 / 4


def test_byte_bpe_equals_tiktoken_and_decodes(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.encode_documents(table(spark), path, "text").collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = row.text or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == own.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


@pytest.mark.parametrize("rows", [TEXTS, []])
def test_token_files_read_back(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    folder = shared_folder(spark, "test-tokens")
    files = token_files.write_token_files(table(spark, rows), path, folder, sequence_length=16)
    found = sorted(token_files.read_documents(files, folder).collect(), key=lambda r: r.start)
    coded = Counter((i, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2])) for i, t in rows)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == coded
    ids = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert ids == sorted(ids)
    starts = np.cumsum([0, *(r.n_tokens for r in found)])[:-1]
    assert [r.start for r in found] == starts.tolist()


def test_words_are_encoded_strung_together(monkeypatch):
    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer, self.strings = tokenizer, 0

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            self.strings += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), "rb") as file:
        definition = file.read()
    plain = Tokenizer.from_str(definition.decode())
    counted = Counted(plain)
    monkeypatch.setattr(token_files, "Tokenizer", type("Made", (), {"from_str": staticmethod(lambda _: counted)}))
    encode, kind = token_files._encoder.__wrapped__(definition)
    texts = [" ".join(f"{word}é{k}" for word in WORDS) for k in range(3)] + ["two  spaces \n and an end ", ""]
    found = [np.frombuffer(ids, kind).tolist() for ids in encode(texts)]
    assert found == [plain.encode(text, add_special_tokens=False).ids for text in texts]
    assert counted.strings < len(WORDS)


def test_quality_ledger_matches_plain_counts(spark):
    lines = [(20, "a b c a b c a b\nx y\nx y\n\n x y"), (21, "$$$ | <b> " * 60), (22, "q " * 70)]
    rows = TEXTS + lines
    found = quality_rules.ledger(table(spark, rows))
    want = []
    for i, text in rows:
        words = (text or "").split(" ") and re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        full = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want.append((i, len(words), len(covered), len(full) - len(set(full)), sum(map(len, words))))
    columns = ("doc_id", "n_words", "n_repeat_words", "n_dup_lines", "word_chars")
    assert Counter(tuple(r) for r in found.select(*columns).collect()) == Counter(want)
    kept = quality_rules.drop_failing(table(spark, rows))
    assert kept.columns == table(spark).columns
    assert not {4, 5, 6, 7, 20, 21, 22} & {r.doc_id for r in kept.collect()}
    alone = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablation(found).collect()}
    assert alone["few_words"][0] == sum(w[1] < 50 for w in want)


def test_items_inside_long_documents(spark):
    items = [(1, prose(30)), (2, prose(45)), (3, None), (4, "one"), (5, prose(30))]
    part = " ".join(items[4][1].split()[:15])
    docs = [(1, f"{BASE} {items[0][1].upper()}\n{prose(500)}"), (2, f"{items[1][1]}"), (3, f"{prose(9)} {part} {prose(9)}"), *TEXTS[3:7]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_items(table(spark, docs), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 2), (7, 4)}
    assert {r.doc_id for r in decontamination.drop_contaminated(table(spark, docs), benchmark).collect()} == {3, 4, 5, 6}
    assert decontamination.find_items(table(spark), benchmark.limit(0)).isEmpty()


def test_short_items_inside_longer_documents(spark):
    items = spark.createDataFrame([(1, "Zebra"), (2, "two zebras run"), (3, prose(30))], "item_id long, text string")
    docs = table(spark, [(1, f"{BASE} zebra {BASE}"), (2, f"{BASE} Two\nzebras run"), (3, "two zebras"), (4, "run two zebras")])
    found = decontamination.find_items(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.containment) for r in found} == {(1, 1, 1.0), (2, 2, 1.0)}


def test_ngram_probabilities_sum_to_one(spark):
    rows = [(k, " ".join(RANDOM.choices(WORDS[:12], k=60))) for k in range(40)] + [(90, None), (91, "")]
    trie = ngram_trie.train(table(spark, rows), shared_folder(spark, "test-ngrams"))
    for context in ([], [WORDS[0]], [WORDS[3], WORDS[5]]):
        total = 0.0
        for word in [*WORDS[:12], ngram_trie.END.decode(), "unknown"]:
            words = [w.encode() for w in [*context, word]]
            total += trie.token_probabilities(trie.word_ids(words), np.array([0]))[2][-1]
        assert total == pytest.approx(1, abs=2e-3)
    scores = {r.doc_id: r for r in ngram_trie.score(table(spark, rows), trie).collect()}
    assert scores[90].n_tokens == scores[91].n_tokens == 1
    assert sum(r.score for r in scores.values()) > sum(r.base_score for r in scores.values())


def test_ngrams_seen_once_are_kept(spark, monkeypatch):
    monkeypatch.setattr(ngram_trie, "SHARD_NODES", 500)
    rows = [(k, " ".join(RANDOM.choices(WORDS, k=60))) for k in range(40)] + [(90, None), (91, "")]
    trie = ngram_trie.train(table(spark, rows), shared_folder(spark, "test-ngrams"))
    texts = [[*(t or "").encode().split(), ngram_trie.END] for _, t in rows]
    counts = [Counter(tuple(t[k : k + n]) for t in texts for k in range(len(t) - n + 1)) for n in (1, 2, 3)]
    assert [sum(s.nodes for s in level) for level in trie.levels] == list(map(len, counts))

    def plain(words: tuple) -> float:
        if len(words) == 1:
            return (counts[0][words] + 0.1) / (counts[0].total() + 0.1 * (len(counts[0]) + 1))
        after = [n for gram, n in counts[len(words) - 1].items() if gram[:-1] == words[:-1]]
        own = max(counts[len(words) - 1][words] - 0.75, 0)
        return (own + 0.75 * len(after) * plain(words[1:])) / sum(after) if after else plain(words[1:])

    for text in texts[:3]:
        found = trie.token_probabilities(trie.word_ids(text), np.array([0]))[2]
        want = [plain(tuple(text[max(k - 2, 0) : k + 1])) for k in range(len(text))]
        assert found == pytest.approx(want, rel=2e-3)


def test_elias_fano_returns_every_value():
    for top in (3, 1000, 10**7):
        values = np.sort(np.random.default_rng(top).integers(0, top, 700))
        assert (ngram_trie.EliasFano.encode(values)[np.arange(700)] == values).all()


def test_quality_model_learns_planted_junk(spark):
    rows = [(k, prose(80) if k % 3 else "$$$ " * 80 + prose(5)) for k in range(300)]
    docs = table(spark, rows + [(900, None), (901, ""), (None, prose(70))])
    labels = spark.createDataFrame([(k, int(k % 3 > 0), None) for k in range(300)] + [(None, 1, 0)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality_model.drop_low_quality(docs, labels).collect()}
    assert kept - {900, 901} == {k for k in range(300) if k % 3} | {None}
    assert quality_model.drop_low_quality(docs, labels.limit(0)).count() == docs.count()


def test_language_field_labels_passages(spark):
    tongues = {"aa": "ka lo mi nu".split(), "bb": "sch pf tz ung".split()}
    made = [(k, " ".join("".join(RANDOM.choices(tongues[x], k=3)) for _ in range(30)), x) for k in range(80) for x in tongues]
    docs = spark.createDataFrame(made + [(900, None, "aa"), (901, "12 34", None)], "doc_id long, text string, lang string")
    model = language.train(docs)
    got = docs.select("lang", "doc_id", language.language_columns(model).alias("l")).select("lang", "doc_id", "l.*").collect()
    assert all(r.lang_pred == ("und" if r.doc_id >= 900 else r.lang) and 0 <= r.score <= 1 for r in got)
    assert language.train(docs.limit(0)).label(["abc", None])[0] == ["und", "und"]


def test_language_is_learned_from_late_passages(spark):
    """The words that tell the languages apart come after some hundred shared ones."""
    late = {"aa": "kalo mino", "bb": "schp tzung"}
    rows = [(k, "12 " * 400 + f"{late[x]} " * 20, x) for k in range(40) for x in late]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.label(list(late.values()))[0] == list(late)
    assert model.label(list(late.values()))[1].min() > 0.9



def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_TRAINING_ROWS", 20)
    rows = [(k, f"kalo mino {k}", "aa") for k in range(2000)] + [(k, f"schp tzung {k}", "bb") for k in range(2000, 2004)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb"]



def test_texts_without_spaces_are_labelled_to_their_end():
    # Invented text in two made-up languages.
    model = language.fit(["kalomino" * 40, "schptzung" * 40] * 20, ["aa", "bb"] * 20)
    assert model.label(["kalomino" * 5 + "schptzung" * 60])[0] == ["bb"]



def test_passages_in_a_second_language_are_returned(spark):
    # Invented text in two made-up languages.
    parts = ["Kalo mino " * 30, "schp  tzung " * 12]
    model = language.fit(["kalo mino " * 20, "schp tzung " * 20] * 20, ["aa", "bb"] * 20)
    docs = spark.createDataFrame([("".join(parts),), (None,)], "text string")
    mixed, empty = (r.l for r in docs.select(language.language_columns(model).alias("l")).collect())
    assert [tuple(p) for p in mixed.passages] == [("aa", 0, 300, 60), ("bb", 300, 144, 24)]
    assert (mixed.lang_pred, mixed.score) == ("aa", pytest.approx(60 / 84))
    assert (empty.lang_pred, empty.score, empty.passages) == ("und", 0, [])



def page(text: str, menu: str, tag: str = "div class='content'") -> str:
    return (
        f"<html><head><title>t</title><script>var a='</p>';</script></head><body><ul class=menu><li>{menu}<li>more</ul>"
        f"<p>Site of the year</p><{tag}><h1>Title {text[:5]}</h1><p>{text} &amp; <b>so</b>\n on<p>last {text[:9]}"
        f"<form><input><p>send</form></{tag.split()[0]}><div id='comments'><p>{text[:7]} nice</div><footer>&copy; us</footer>"
    )


def test_wrapper_finds_the_varying_content(spark):
    texts = [prose(40) for _ in range(12)]
    rows = [(k, f"http://A.example/{k}", page(t, f"m{k % 4}")) for k, t in enumerate(texts)]
    rows += [(20, "http://b.example", page(texts[0], "x", "article")), (21, None, None), (22, "http://b.example", "")]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = [f"Title {t[:5]}".strip() + f"\n{t} & so on\nlast {t[:9]}".rstrip() for t in texts]
    assert [" ".join(found[k].split()) for k in range(12)] == [" ".join(w.split()) for w in want]
    assert found[21] == found[22] == ""


def test_recurring_headings_and_copied_pages_keep_their_blocks(spark):
    """Titles on a host full of copies, and headings that every page has, belong to the article."""
    def recipe(k: int, body: str) -> str:
        return (
            f"<body><h1>Our kitchen</h1><ul class=menu><li>home</ul><div class=text><h1>Dish {k}</h1><h2>Ingredients</h2>"
            f"<ul><li>{body[:20]}<li>salt</ul><div class=steps><h2>Method</h2><p>{body}<p>Enjoy</div></div><p>Made by us</body>"
        )

    bodies = [prose(40) for _ in range(6)]
    rows = [(k, "http://a.example", recipe(k % 6 if k < 12 else 0, bodies[k % 6 if k < 12 else 0])) for k in range(60)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k in range(6):
        want = f"Dish {k}\nIngredients\n{bodies[k][:20].strip()}\nsalt\nMethod\n{bodies[k]}\nEnjoy"
        assert found[k] == found[k + 6] == want
    assert found[59] == found[0]


def test_outlines_of_a_host_are_merged_in_groups(spark, monkeypatch):
    """The texts are those that a single merge of all outlines gives."""
    rows = [(k, "http://a.example", f"<body><p>Our site</p><div class=text><h1>T{k}</h1><p>{prose(30)}<{tag}>{k}</{tag}></div><b>us</b>")
            for k, tag in enumerate(["pre", "ul", "ol", "dl", "table", "h3", "h4", "h5"] * 8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted(page_text.extract_text(pages).collect())
    parts = page_text.learn_wrappers(pages)
    assert parts.count() == 8 and page_text.MERGE_GROUPS > 1
    monkeypatch.setattr(page_text, "MERGE_GROUPS", 1)
    assert found == sorted(page_text.extract_text(pages).collect())
    assert all(r.text.startswith(f"T{r.page_id}\n") for r in found)


def test_names_that_tell_a_state_hide_no_article(spark):
    """Articles in containers whose names mention asides without being ones, deep and broken markup."""
    texts = [prose(30) for _ in range(8)]
    wrap = "<body class='single has-sidebar'><div class='content no-sidebar comments-open'><div class='elementor-widget'>"
    rows = [(k, "http://a.example", f"{wrap}<h1>T{k}</h1><p>{t} <math><mi>x</mi></math></p></div></div><div class='cookie-banner'><p>{t[:9]}</div>")
            for k, t in enumerate(texts)]
    rows += [(20, "http://b.example", "<div>" * 5000 + texts[0] + "</div>" * 5000), (21, "http://b.example", "<div>" * 1200 + "<p>" + texts[1])]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[k] for k in range(8)] == [f"T{k}\n{t} x" for k, t in enumerate(texts)]
    assert (found[20], found[21]) == (texts[0], texts[1])


@pytest.mark.parametrize("part", ["<a ", '<a b="', "<a b='\" ", "<", "<!-- ", "<!x ", "</b", "<script>", "<p></i>", '<p a=">'])
def test_a_megabyte_of_broken_markup_is_read_at_once(part):
    start = time.process_time()
    page_text.parse("<p>text</p>" + part * (1_000_000 // len(part)))
    assert time.process_time() - start < 20


def test_url_rules_and_templates(spark):
    urls = ["http://X.Example.ORG/es/1", "http://example.org/en/12", "http://a.org/q", "https://n.net?x", None, "nourl", "http://c.com/de/4#f"]
    rules = (*url_templates.RULES, url_templates.Rule("mix.net", "/bad/1", "block"), url_templates.Rule("mix.net", "/good/1", "allow"))
    urls += [f"http://mix.net/{part}/{k}" for part in ("bad", "good") for k in range(10, 40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_templates.judge_pages(pages, rules).collect()}
    assert [got[k].rule for k in range(7)] == ["example.org/es/", "example.org/en/1", "org/", None, None, None, "com/de/"]
    assert (got[0].host, got[3].path, got[4].host, got[5].path) == ("x.example.org", "", "", "")
    assert {got[k].verdict for k in range(7, 37)} == {"block"}
    assert {got[k].verdict for k in range(37, 67)} == {"allow"}


def plain_purity(pages: list[tuple]) -> dict[int, float]:
    """Walk down each host's tree: (id, host, segments, blocked) to the share of blocked pages."""
    found = {}

    def smoothed(rows: list[tuple], wider: float) -> float:
        labels = [r[3] for r in rows if r[3] is not None]
        return (sum(labels) + url_templates.SMOOTHING * wider) / (len(labels) + url_templates.SMOOTHING)

    def down(rows: list[tuple], level: int, purity: float) -> None:
        found.update((r[0], purity) for r in rows)
        deeper = [r for r in rows if len(r[2]) > level]
        rest, branches = [], {}
        for r in deeper:
            branches.setdefault(r[2][level], []).append(r)
        for own in branches.values():
            labels = [r[3] for r in own if r[3] is not None]
            others = smoothed([r for r in deeper if r not in own], purity)
            differs = not labels or abs(sum(labels) / len(labels) - others) > 2 * (others * (1 - others) / len(labels)) ** 0.5
            if len(own) >= url_templates.SUPPORT and differs:
                (down if len(own) >= 3 else found.update)(own, level + 1, smoothed(own, purity))
            else:
                rest += own
        if len(rest) >= 3:
            down(rest, level + 1, smoothed(rest, purity))
        else:
            found.update((r[0], smoothed(rest, purity)) for r in rest)

    for host in {r[1] for r in pages}:
        rows = [r for r in pages if r[1] == host]
        labels = [r[3] for r in rows if r[3] is not None]
        down(rows, 0, sum(labels) / len(labels) if labels else 0.0)
    return found


def test_template_tree_equals_a_plain_one(spark):
    pages = []
    for k in range(400):
        host, depth = RANDOM.choice(["a.net", "b.net", "c.net"]), RANDOM.randint(0, 6)
        parts = [RANDOM.choice(["x", "y", "z", str(RANDOM.randint(0, 99))]) for _ in range(depth)]
        bad = None if host == "c.net" or RANDOM.random() < 0.5 else ("y" in parts[:2] or len(parts) > 5)
        pages.append((k, host, parts, bad))
    rows = [(k, f"http://{host}/{'/'.join(parts)}", bad) for k, host, parts, bad in pages]
    table = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    found = {r.page_id: r for r in url_templates.judge_pages(table, (), F.col("bad")).collect()}
    want = plain_purity(pages)
    assert {k: r.purity for k, r in found.items()} == pytest.approx(want)
    assert {found[k].verdict for k, host, _, _ in pages if host == "c.net"} == {"allow"}
    assert {r.verdict for r in found.values()} == {"allow", "block"}
    alone = url_templates.judge_pages(table.where("url like 'http://a.net%'"), (), F.col("bad")).collect()
    assert {r.page_id: r.purity for r in alone} == pytest.approx({k: want[k] for k, host, _, _ in pages if host == "a.net"})
    assert url_templates.judge_pages(table.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        simhash.near_duplicate_groups, quality_rules.ledger, simhash.drop_near_duplicates, quality_rules.drop_failing,
        lambda docs: ngram_trie.score(docs, ngram_trie.train(docs, shared_folder(docs.sparkSession, "test-empty"))),
    ],
)
def test_empty_tables(spark, job):
    assert job(table(spark, [])).isEmpty()


def test_byte_bpe_remembers_few_words():
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    with open(path, "rb") as file:
        bpe = byte_bpe.ByteBPE(file.read())
    for k in range(8):
        # Words made up for the test, none of them twice.
        text = " ".join(f"w{n}" for n in range(k * 60_000, (k + 1) * 60_000))
        assert bpe.decode(bpe.encode([text])[0]) == text.encode()
    assert len(bpe.encode.chunks.known) + len(bpe.encode.chunks.before) <= 400_000
