"""Corpus operators against brute force, exact round trips and small odd inputs."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import (
    byte_pairs, decontamination, line_templates, main_text, near_duplicates, quality_rules,
    repeated_passages, token_files, url_filter, virtual_slots,
)
from marketlens.llm.storage import RunFolder, tokenizer_file

WORDS = ["alpha", "beta", "Gamma", "delta", "été", "zeta", "eta", "theta", "iota", "kappa"]


def _split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Random texts with copies, edited copies and shared passages, and odd ones."""
    rng = random.Random(7)
    passage = " ".join(rng.choices(WORDS, k=60))
    made: list[str | None] = [None, "", " \n\t ", "one", "one", "two words", passage]
    for _ in range(60):
        text = " ".join(f"{rng.choice(WORDS)}{rng.randint(0, 40)}" for _ in range(rng.randint(3, 150)))
        made.append(text)
        if rng.random() < 0.4:
            made += [text, text.upper(), text + " more", text + "\n" + passage]
    made.append("long " * 30_000)
    return made


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words long")


@pytest.fixture
def folder(spark):
    return RunFolder(spark, "test")


def test_near_duplicate_groups_equal_brute_force(documents, texts, folder):
    sets = []
    for text in texts:
        words = _split(_lower(text))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(documents, folder).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    assert all(found[i].kept == (group[i] == i) for i in found)


def test_near_duplicates_without_rows_or_ids(spark, folder):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(empty, folder).count() == 0
    rows = [(None, "the same text of six words"), (1, "the same text of six words"),
            (2, "the same text of six words"), (None, None)]
    kept = near_duplicates.drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string"), RunFolder(spark, "test"))
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == ["1", "None", "None"]


def test_near_duplicates_of_repeated_rows(spark, documents, folder):
    shared_ids = spark.createDataFrame(
        [(900, "one text of six short words"), (900, "quite another text of seven short words"),
         (901, "one text of six short words"), (902, "Quite another text of seven short words")],
        "doc_id long, text string")
    once = near_duplicates.near_duplicate_groups(documents, folder).collect()
    one = documents.select("doc_id", "text")
    repeated = one.union(one).union(shared_ids)
    twice = near_duplicates.near_duplicate_groups(repeated, RunFolder(spark, "test")).collect()
    assert sorted(map(str, (r for r in twice if r.doc_id < 900))) == sorted(map(str, [*once, *once]))
    assert sorted((r.doc_id, r.component_id) for r in twice if r.doc_id >= 900) == [
        (900, 900), (900, 900), (901, 900), (902, 900)]


def test_near_duplicates_take_the_texts_out_once(spark, documents, folder, monkeypatch):
    stored = folder.save(documents, "documents")
    save, readers = RunFolder.save, []

    def watch(self, df, name):
        if any("/documents/" in file for file in df.inputFiles()):
            readers.append(name)
        return save(self, df, name)

    monkeypatch.setattr(RunFolder, "save", watch)
    near_duplicates.near_duplicate_groups(stored, folder)
    assert readers == ["signatures", "texts"]


@pytest.mark.parametrize("group_bytes", [repeated_passages.GROUP_BYTES, 1000])
def test_repeated_passages_equal_brute_force(documents, texts, folder, monkeypatch, group_bytes):
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", group_bytes)
    size = repeated_passages.WINDOW
    words = [_split(text) for text in texts]
    seen = collections.Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    found = {r.doc_id: r for r in repeated_passages.remove_repeats(documents, folder).collect()}
    for number, w in enumerate(words):
        gone = {j for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1
                for j in range(i, i + size)}
        assert found[number].n_words == len(w)
        assert found[number].n_removed == len(gone)
        assert found[number].kept_text == " ".join(x for i, x in enumerate(w) if i not in gone)


def test_no_group_of_passages_outgrows_a_task(spark, folder, monkeypatch):
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", 5000)
    sorted_groups, grouped = repeated_passages._sorted_groups, []
    map_batches = repeated_passages.map_batches

    def watch(df, function, schema):
        if function is sorted_groups:
            grouped.extend(df.groupBy("prefix").agg(F.sum(F.length("piece")).alias("size")).collect())
        return map_batches(df, function, schema)

    monkeypatch.setattr(repeated_passages, "map_batches", watch)
    around = lambda i, side: " ".join(f"{side}{i}-{j}" for j in range(40))
    phrase = " ".join(f"shared{j}" for j in range(20))
    rows = [(f"{around(i, 'a')} {phrase} {around(i, 'b')}",) for i in range(100)]
    found = repeated_passages.repeated_windows(spark.createDataFrame(rows, "text string"), folder)
    assert found.count() == 0
    assert max(r["size"] for r in grouped) <= 5000


@pytest.mark.parametrize("block", [decontamination.AUTOMATON_WORDS, 40])
def test_benchmark_marks_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", block)
    rng = random.Random(3)
    make = lambda most: " ".join(rng.choices("abCdé", k=rng.randint(0, most)))
    docs = [(i, make(60)) for i in range(80)] + [(90, None), (91, "...")]
    items = [(i, make(30)) for i in range(12)] + [(50, None), (51, "a b c")]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    windows = collections.defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(str(item))
    marked = decontamination.mark_benchmark(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"))
    for row in marked.collect():
        w, hit, found = words(row.text), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= owners
        spans = [j for a, b in zip(row.hits[::2], row.hits[1::2], strict=True) for j in range(a, b)]
        assert (row.n_words, spans, row["items"]) == (len(w), sorted(hit), sorted(found))


def test_a_large_benchmark_is_searched_in_one_step(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 40)
    items = [(i, " ".join(f"item{i}-{j}" for j in range(10))) for i in range(60)]
    marked = decontamination.mark_benchmark(
        spark.createDataFrame(items, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"))
    assert marked._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert {r.doc_id: r["items"] for r in marked.collect()} == {i: [str(i)] for i, _ in items}


def test_passages_after_unknown_words_are_found(monkeypatch):
    monkeypatch.setattr(decontamination, "_TABLE_BITS", 6)
    passage = " ".join(f"item{i}" for i in range(12))
    finder = decontamination._Finder((("1", passage),), 10)
    texts = [f"before{i} {passage} after{i}" for i in range(300)]
    marked, found = finder.find(decontamination._find(pa.array(texts)))
    assert found == [{"1"}] * len(texts)
    assert (marked.reshape(-1, 14) == [False, *[True] * 12, False]).all()


def test_quality_measures_equal_brute_force(documents, texts):
    for row in quality_rules.judge_lines(documents.withColumn("kept", F.lit("x"))).collect():
        text = texts[row.doc_id] or ""
        words = _split(text)
        seen = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeats = {j for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1
                   for j in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(repeats))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeats) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_quality_rules_reject_junk_and_keep_prose(spark):
    prose = " ".join(f"word{i}" for i in range(40)) + "."
    rows = [(1, prose), (2, " | ".join(f"link{i}" for i in range(40))),
            (3, " ".join(f"word{i}%%%" for i in range(40))), (4, f"{prose}\nHome | About | Contact | Help | More |")]
    judged = {r.doc_id: r for r in quality_rules.judge_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [judged[i].kept for i in (1, 2, 3, 4)] == [True, False, False, True]
    assert judged[4].cleaned_text == prose


def test_menus_and_notices_go_and_paragraphs_stay_apart(spark):
    prose = "\n\n".join(" ".join(f"{w}{i}{end}" for end in "xy" for w in WORDS) + "." for i in range(4))
    menu = "\n".join(["Home", "About us", "News", "Our shop", "Contact", "Careers", "Help"])
    crumbs = "Home > Shop > Shoes / Boots / Winter"
    notice = "We use cookies to improve your visit.\nCopyright 2019 Example. All rights reserved."
    verse = "A short line,\nand one more.\nIt has an end.\nIs that a menu?\nNo, it is not."
    rows = [(1, f"{menu}\n{prose}"), (2, f"{crumbs}\n{prose}"), (3, f"{prose}\n{notice}"), (4, prose),
            (5, f"{prose}\n{verse}"), (6, "\n".join([menu] * 1 + [crumbs] * 1 + [notice]))]
    judged = {r.doc_id: r for r in quality_rules.judge_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [judged[i].cleaned_text for i in range(1, 5)] == [prose] * 4
    assert judged[5].cleaned_text == rows[4][1]
    assert [judged[i].kept for i in range(1, 7)] == [True] * 5 + [False]


def test_many_tasks_read_token_files(spark, folder):
    files = spark.createDataFrame([(0, i, f"f{i}", 1) for i in range(40)],
                                  "part int, number int, file string, n_tokens long")
    read = token_files.read_token_files(files.coalesce(1), folder.path)
    assert read.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1


def test_rows_of_figures_are_no_template(spark, folder):
    rows = [(i, f"{' '.join(w + 'abcdefghijklmno'[i] for w in WORDS)}\n{i} {i * 7} {i * 31} {i * 101}\n1 2 3 4")
            for i in range(15)]
    cleaned = line_templates.remove_recurring_lines(
        spark.createDataFrame(rows, "doc_id long, text string"), folder).collect()
    # The row that is the same everywhere recurs.
    assert {r.doc_id: r.text for r in cleaned} == {i: t.removesuffix("\n1 2 3 4") for i, t in rows}


def test_byte_pairs_equal_the_library():
    path = tokenizer_file("byte_bpe_50k.json")
    library, own, rng = Tokenizer.from_file(path), byte_pairs.BytePairs(path), random.Random(1)
    parts = ["a", "The", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "'s", "é", "é", "²", "中", "🙂",
             "<|endoftext|>", "<|", "...", "\x00", "İ", "%%%", "7"]
    for text in ["", "ab" * 2000, *("".join(rng.choices(parts, k=12)) for _ in range(2000))]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(ids).decode("utf-8", "replace") == text


def test_tokens_round_trip_as_columns(documents, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = byte_pairs.encode_texts(documents, path)
    decoded = byte_pairs.decode_tokens(encoded, path).collect()
    assert {r.doc_id: r.decoded for r in decoded} == {i: t or "" for i, t in enumerate(texts)}


@pytest.mark.parametrize("n", [0, 1, 5000])
def test_token_file_gives_any_stretch(n):
    rng = np.random.default_rng(n)
    ids = rng.integers(0, 1 << 32, n, dtype=np.uint64).astype(np.uint32) >> rng.integers(0, 32, n).astype(np.uint32)
    file = token_files.TokenFile(token_files.pack([8, 9], [ids[:n // 3], ids[n // 3:]]))
    assert file.document(0).tolist() == ids[:n // 3].tolist()
    for start in range(0, n, 611):
        assert file.tokens(start, min(n, start + 900)).tolist() == ids[start:start + 900].tolist()


def test_documents_read_back_from_token_files(documents, texts, folder):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    files = folder.save(token_files.write_token_files(
        documents, lambda: token_files.WordTokens(path).encode, f"{folder.path}/files"), "manifest")
    rows = token_files.read_token_files(files, f"{folder.path}/files").orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, texts, strict=True):
        n = len(library.encode(text or "", add_special_tokens=False).ids) + 1
        assert (row.start, row.n_tokens) == (start, n)
        start += n


def test_slots_balance_and_move_little():
    rng = random.Random(2)
    sizes = [rng.randint(0, 1000) for _ in range(4096)]
    first = virtual_slots.assign_slots(sizes, 24)
    filled = [sum(s for s, shard in zip(sizes, first, strict=True) if shard == i) for i in range(24)]
    assert max(filled) - min(filled) <= 1000
    grown = virtual_slots.assign_slots(sizes, 25, first)
    moved = [a != b for a, b in zip(first, grown, strict=True)]
    assert sum(moved) < 2 * len(sizes) / 25
    assert max(sum(s for s, shard in zip(sizes, grown, strict=True) if shard == i)
               for i in range(25)) <= 1.03 * sum(sizes) / 25


def test_shards_hold_every_document_once(spark, sf001):
    rows = virtual_slots.shard_documents(spark, sf001).toPandas()
    assert len(rows) == rows.doc_id.nunique() == 1000
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_url_rules_and_models(spark):
    urls = ["http://A.net/x", "https://www.example.net/en/1?q", "http://example.com/de/1", "http://x.org/fr/",
            "x.net/y", None, "http://net", "http://notexample.com/de/"]
    urls += [f"http://site{i % 9}.example.com/{i}" for i in range(300)]
    urls += [f"http://free-casino{i}.example.com/" for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [found[i].rule for i in range(8)] == ["net/", "example.net/en/", "example.com/de/", "org/fr/",
                                                 None, None, None, None]
    assert (found[0].host, found[0].path, found[5].host, found[6].path) == ("a.net", "/x", "", "")
    assert found[4].verdict == "allow"
    assert {found[i].verdict for i in range(8, 308)} == {"allow"}
    assert {found[i].verdict for i in range(308, len(urls))} == {"block"}


def test_url_models_read_paths_and_no_host_vouches_for_itself(spark):
    urls = [f"http://{a}-{b}.example.org/{c}/{i}" for a in ("alpha", "gamma", "delta") for b in WORDS[5:]
            for c in ("news", "garden") for i in range(3)]
    urls += [f"http://free-casino-bonus{i}.example.org/" for i in range(20)]
    bad = ["http://alpha-zeta.example.org/free-casino-bonus",
           *(f"http://free-casin0-bonus.example.org/{i}" for i in range(3000))]
    pages = spark.createDataFrame(list(enumerate(urls + bad)), "page_id long, url string")
    found = {r.url: r.verdict for r in url_filter.judge_urls(pages).collect()}
    assert {found[url] for url in urls[:-20]} == {"allow"}
    assert {found[url] for url in bad} == {"block"}


def test_a_term_inside_another_word_is_no_sample(spark):
    urls = [f"http://{w}-{v}.example.org/about/{i}" for w in ("alphabet", "better", "garden") for v in LETTERS[:9]
            for i in range(3)]
    urls += [f"http://free-casino{i}.example.org/" for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.url: r.verdict for r in url_filter.judge_urls(pages).collect()}
    assert found == {url: "block" if "casino" in url else "allow" for url in urls}


def test_recurring_lines_go_from_every_document(spark, folder):
    prose = lambda i: " ".join(f"{w}-{i}-{j}" for j, w in enumerate(WORDS * 3))
    rows = [(i, f"{prose('abcdefghijklmnop'[i])}\nPage {i} of 20, all rights reserved") for i in range(16)]
    rows += [(20, None), (21, ""), (22, "Page 3 of 20, all rights reserved")]
    cleaned = {r.doc_id: r for r in line_templates.remove_recurring_lines(
        spark.createDataFrame(rows, "doc_id long, text string"), folder).collect()}
    assert all(cleaned[i].text == rows[i][1].split("\n")[0] for i in range(16))
    assert (cleaned[20].text, cleaned[21].text, cleaned[22].text) == (None, "", "")


def _cleaned(spark, folder, texts: list[str]) -> list[str]:
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in line_templates.remove_recurring_lines(rows, folder).orderBy("doc_id").collect()]


LETTERS = "abcdefghijklmnopqrstuvwxyz"


def _prose(name: str, n_lines: int = 3) -> str:
    return "\n".join(" ".join(f"{name}{w}{v}" for w in WORDS) for v in WORDS[:n_lines])


def test_a_branch_holds_many_templates(spark, folder):
    """Forty other lines share the branch of a template, and another template does."""
    own = [_prose(LETTERS[i]) for i in range(24)]
    others = [f"Read more about {a}{b} {a}x {b}y {a}{b}z" for a in LETTERS[:8] for b in LETTERS[:5]]
    texts = [f"{own[i]}\nRead more about {LETTERS[i]}son in our {'archive' if i < 12 else 'shop'}" for i in range(24)]
    texts += [f"{_prose(f'{i}q'.translate(str.maketrans('0123456789', LETTERS[:10])))}\n{line}"
              for i, line in enumerate(others)]
    assert _cleaned(spark, folder, texts) == own + texts[24:]


@pytest.mark.parametrize("line", ["Posted by {} on our community web site", "{} wrote this on our community web site",
                                  "The {} team runs our community web site"])
def test_a_leading_word_may_vary(spark, folder, line):
    own = [_prose(LETTERS[i]) for i in range(12)]
    assert _cleaned(spark, folder, [f"{o}\n{line.format(LETTERS[i] + 'son')}" for i, o in enumerate(own)]) == own


def test_short_articles_lose_boilerplate_and_copies_stay_whole(spark, folder):
    footer = "Copyright by the owners of this site, who reserve all of their rights in every country"
    long = [f"{_prose(LETTERS[i])}\n{footer}" for i in range(12)]
    short = [f"Only {LETTERS[i]} here\n{footer}" for i in range(12)]
    lines = _prose("copied", 8).split("\n")
    copies = ["\n".join([*lines[:i % 8], f"edited {LETTERS[i]}", *lines[i % 8 + 1:]]) for i in range(20)]
    assert _cleaned(spark, folder, long + short + copies) == [
        t.removesuffix(f"\n{footer}") for t in long + short] + copies


def test_copies_with_inserted_words_stay_whole(spark, folder):
    lines, rng, copies = _prose("copied", 10).split("\n"), random.Random(3), []
    for i in range(60):
        edited = set(rng.sample(range(10), 7))
        copies.append("\n".join(line.replace(
            "copiedzeta", f"{LETTERS[i % 26]}{LETTERS[i // 26]} copiedzeta") if at in edited else line
            for at, line in enumerate(lines)))
    assert _cleaned(spark, folder, copies) == copies


def test_line_templates_of_no_documents(spark, folder):
    assert _cleaned(spark, folder, []) == []


def test_the_words_of_all_lines_are_not_kept(spark, folder):
    """While the documents are shuffled at the end, no second copy of their text fills the disk."""
    rng = random.Random(5)
    texts = ["\n".join(" ".join("".join(rng.choices(LETTERS, k=9)) for _ in range(30)) for _ in range(10))
             for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cleaned = line_templates.remove_recurring_lines(rows, folder)
    kept = sum(os.path.getsize(os.path.join(path, name))
               for path, _, names in os.walk(folder.path.removeprefix("file:")) for name in names)
    assert 0 < kept < sum(map(len, texts)) / 3
    assert [r.text for r in cleaned.orderBy("doc_id").collect()] == texts


def test_templates_recur_across_documents_not_within_one(spark, folder):
    names = [f"{a}{b}" for a in WORDS[:4] for b in WORDS[:3]]
    prose = lambda name: "\n".join(" ".join(f"{name}{w}{v}" for w in WORDS) for v in WORDS)
    within = [f"Read more about {name} in our large archive" for name in names]
    across = [f"All the news on {name} from our own reporters" for name in names]
    said = [f"She said to {name}" for name in names]
    rows = [(0, "\n".join([prose("x"), *within])), (1, "\n".join([prose("y"), *said]))]
    rows += [(i, f"{prose(names[i - 2])}\n{across[i - 2]}") for i in range(2, 14)]
    cleaned = {r.doc_id: r.n_removed_lines for r in line_templates.remove_recurring_lines(
        spark.createDataFrame(rows, "doc_id long, text string"), folder).collect()}
    assert cleaned == {0: 0, 1: 0} | dict.fromkeys(range(2, 14), 1)


def test_main_text_of_an_unseen_layout(spark):
    page = """<html><head><title>x</title></head><body><header><ul class="menu"><li><a href=/>Home</a></ul>
      </header><div class="cookie-banner"><p>We use cookies.</p></div><div class="col"><h2>Two
      rivers</h2><p>One runs north, past hills &amp; mills. It is slow.</p><p>The other runs south; nobody
      knows <i>why</i> it does.</p><form><p>Subscribe</p></form></div><div class="comments"><p>I liked it a
      lot.</p></div><footer><p>Copyright</p></footer></body></html>"""
    rows = [(1, page), (2, None), (3, ""), (4, "<"), (5, "<article>Hi <b>y</b>ou</article>")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert found == {1: "Two rivers One runs north, past hills & mills. It is slow. The other runs south; "
                        "nobody knows why it does.", 2: "", 3: "", 4: "", 5: "Hi you"}


def test_main_text_of_article_pages(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet"))
    texts = main_text.extract_main_text(pages).select("page_id", "text", "n_chars").toPandas()
    sources = pages.toPandas().set_index("page_id").html
    for row in texts.itertuples():
        article = re.search("<article>(.*?)</article>", sources[row.page_id], re.S)[1]
        blocks = re.sub("<(?!/?b>)[^>]*>", " ", article).replace("<b>", "").replace("</b>", "")
        assert row.text == " ".join(main_text.unescape(blocks).split())
        assert row.n_chars == len(row.text)


def test_pipeline_stages_keep_the_columns(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    tokens = corpus_pipeline.run(spark, sf0001)
    assert tokens.columns == [*docs.columns, "tokens"]
    assert 0 < tokens.count() < docs.count()
