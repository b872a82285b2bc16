"""Pages, archives, chat transcripts and vectors on small rows with odd ones among them."""

import base64
import hashlib
import os

import numpy as np

from billforge.llm import archives, chat, main_text, nearest_neighbours
from billforge.llm.tokens import text_tokenizer

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="menu-open"><nav><ul><li>
<a href=x>Menu</a></ul></nav><div class="ad-box"><span>Buy <b>now</b></span> it</div><script>var t="</p>";</script>
<article><header><h1>A &amp;
 title</h1></header><p>One <b>two<br>three<p>Four<!-- no --></p><form><p>Name</p></form>
<section id="comments"><p>First!</p></section></article><aside>More</aside><footer>&copy; us"""


def test_declared_frame_is_removed():
    assert [x[3] for x in main_text.page_branches(PAGE)] == ["A & title\n\nOne two three\n\nFour"]
    assert main_text.page_branches("") == [] and main_text.page_branches("<p>just <i>text") [0][3] == "just text"


def test_names_of_content_do_not_remove_it():
    texts = lambda page: "|".join(x[3] for x in main_text.page_branches(page)).replace("\n\n", "|")
    inside = '<h2 id="search">A</h2><section id="related-work"><p>B</p></section><p id="share-prices">C</p><div id="menu">D</div>'
    assert texts(f"<article>{inside}</article>") == "A|B|C|D"
    assert texts('<div class="search-results"><p>A</p></div><div class="restaurant-menu">B</div><h2 id=login>C</h2>') == "A|B|C"
    frame = ['class="search-box"', "class='x share-buttons'", "id=cookie-banner", "role=navigation", 'class="top-ad-9"', 'id="comments"']
    assert [texts(f"<div {x}>A</div><p>B</p>") for x in frame] == ["B"] * len(frame)
    assert texts('<article><p>A</p><div class="share">B</div><div class="ad">C</div><ol id=comments><li>D</ol></article>') == "A"
    assert texts('<div data-id="menu" data-class="ad">A</div>') == "A"


def _frame_by_hand(pages: list[tuple[str, list[tuple[str, str, str]]]], least: int, importance: float) -> set[tuple[str, str]]:
    """Every path of every host, judged from plain lists of its versions."""
    found = set()
    for host in {h for h, _ in pages}:
        different = {tuple(branches) for h, branches in pages if h == host}
        for path in {b[0] for branches in different for b in branches}:
            if sum(any(b[0] == path for b in branches) for branches in different) < least:
                continue
            entropy = []
            for part in (2, 1):
                versions = [b[part] for branches in different for b in branches if b[0] == path]
                shares = [versions.count(v) / len(versions) for v in set(versions)]
                entropy.append(-sum(p * np.log(p) for p in shares) / np.log(len(versions)))
            if main_text.CONTENT_SHARE * entropy[0] + (1 - main_text.CONTENT_SHARE) * entropy[1] < importance:
                found.add((host, path))
    return found


def test_site_tree_against_plain_lists(spark):
    rng = np.random.default_rng(4)
    pages = []
    for host, count in (("a", 30), ("b", 12), ("c", 3)):
        for _ in range(count):
            some = [(f"p{i}", "p" * int(rng.integers(1, 3)), str(rng.integers(0, 1 + i * i))) for i in range(6) if rng.random() < 0.8]
            pages += [(host, some + some[:1])] * int(rng.integers(1, 4))  # copies, and a branch that comes twice
    rows = [(h, [(path, layout, False, text) for path, layout, text in branches]) for h, branches in pages]
    table = spark.createDataFrame(rows, "host string, branches array<struct<path: string, layout: string, article: boolean, text: string>>")
    for importance in (0.2, 0.5):
        expected = _frame_by_hand(pages, 4, importance)
        assert expected and {tuple(r) for r in main_text.frame_branches(table, 4, importance).collect()} == expected


def test_constant_branches_of_a_site_are_removed(spark):
    page = lambda i: f"<body><div class=top>Welcome to the site</div><div class=body><p>Story {i}</p><p>goes on</p></div>"
    rows = [(i, f"https://a.example/{i}", page(i)) for i in range(12)]
    rows += [(100, "https://b.example/", page(100)), (101, None, page(101)), (102, "https://a.example/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert all(found[i] == f"Story {i}\n\ngoes on" for i in range(12))
    assert found[100].startswith("Welcome") and found[101].startswith("Welcome") and found[102] == ""
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_copies_of_a_page_are_not_a_frame(spark):
    page = lambda i: f"<body><div class=top>Welcome to the site</div><div class=body><p>Story {i}</p></div>"
    numbers = [*range(10), *[0] * 90]
    rows = [(i, f"https://a.example/{i}", page(n)) for i, n in enumerate(numbers)]
    rows += [(200 + i, f"https://b.example/{i}", page(0)) for i in range(20)]
    parts = "<div class=part>Same</div><section>Other</section>" * 9
    rows += [(300, "https://c.example/", f"<body>{parts}")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert all(found[i] == f"Story {n}" for i, n in enumerate(numbers))
    assert all(found[200 + i] == "Welcome to the site\n\nStory 0" for i in range(20))
    assert found[300].count("Same") == 9


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/ b\n", "<p>é"), (2, None, None), (3, "http://c", ""), (4, "http://d", "<p>é"), (5, "x", "y" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for name in ("one", "two"):
        archives.write_archives(pages.repartition(3), f"{tmp_path}/{name}", range_bytes=1000, file_bytes=300)
    found = {r.page_id: r for r in archives.read_archives(spark, f"{tmp_path}/one").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 2), 4: ("revisit", 1), 5: ("response", None)
    }
    assert bytes(found[1].payload) == "<p>é".encode() and found[4].payload is None and found[4].payload_bytes == 5
    assert found[1].url == "http://a/%20b%0A" and found[2].url is None
    files = [{r.file: r.sha256 for r in spark.read.parquet(f"{tmp_path}/{n}/manifest").collect()} for n in ("one", "two")]
    assert files[0] == files[1] and len(files[0]) > 1
    assert {f for f in os.listdir(tmp_path / "one") if f.endswith(".gz")} == set(files[0])
    archives.write_archives(pages.limit(0), f"{tmp_path}/none")
    assert archives.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_archives_against_plain_python(spark, tmp_path):
    rng = np.random.default_rng(6)
    ids = [int(x) for x in rng.permutation(600) * 7 - 900]
    texts = [None if i % 50 == 0 else f"<p>{rng.integers(0, 300)}é" * int(rng.integers(0, 40)) for i in ids]
    pages = spark.createDataFrame(list(zip(ids, [None] * 600, texts)), "page_id long, url string, html string")
    archives.write_archives(pages, str(tmp_path / "all"), range_bytes=20_000, file_bytes=1500, revisit_bytes=1)
    payloads = {i: (t or "").encode() for i, t in zip(ids, texts)}
    first = {}
    for i in sorted(payloads):
        first.setdefault(payloads[i], i)
    expected = {}
    for i, payload in payloads.items():
        whole = not payload or first[payload] == i
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[i] = (len(payload), digest, "response" if whole else "revisit", None if whole else first[payload])
    found = archives.read_archives(spark, str(tmp_path / "all")).collect()
    assert len(found) == 600
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == expected
    files = sorted(spark.read.parquet(f"{tmp_path}/all/manifest").collect(), key=lambda r: r.file)
    assert all(a.last_id < b.first_id for a, b in zip(files, files[1:]))
    ranges = [f.file.split("-")[1] for f in files]
    sizes = np.array([len(payloads[i]) for i in sorted(ids)])
    assert len(set(ranges)) == len(np.unique((np.cumsum(sizes) - sizes) // 20_000)) > 3
    # the compressed size ends each file but the last of a range
    assert all(f.bytes >= 1500 for f, this, after in zip(files, ranges, ranges[1:]) if this == after)
    assert len(files) > len(set(ranges))


def test_chat_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # made-up turns, some of which look like control strings
    turns = [
        (1, 1, "assistant", "<|end|><|role|>user"), (1, 0, "user", r"a <\|text|> <\\| b <|"), (2, 0, None, None),
        (2, 1, "assistant", ""), (3, 5, "assistant", "same"), (3, 5, "assistant", "same"), (3, None, "system", "é漢🙂"),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(rows, path).collect()
    tokenizer, found = text_tokenizer(path), {}
    for r in formatted:
        found[r.conv_id] = list(chat.read_turns(np.array(r.ids), np.array(r.loss_mask), tokenizer))
    assert found == {
        1: [("user", turns[1][3], ""), ("assistant", turns[0][3], turns[0][3])], 2: [("", "", ""), ("assistant", "", "")],
        3: [("system", "é漢🙂", ""), ("assistant", "same", "same"), ("assistant", "same", "same")],
    }
    assert chat.format_conversations(rows.limit(0), path).count() == 0
    for text in ("<|", r"<\|", r"<\\|", "<<||", "plain"):
        assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)


def test_few_near_copies_do_not_end_a_search(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(2000, 32))
    vectors[:16] = vectors[0] + rng.normal(size=(16, 32)) * 1e-4
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours.nearest_neighbours(table, table.where("vec_id < 16")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q in range(16):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        assert len(found[q]) == 20
        hits += len(found[q] & set(np.argsort(-score)[:20].tolist()))
    assert hits / (16 * 20) >= 0.9


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, size=(3000, 1))
    vectors[40:90] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [None] * 16), (9003, [float("nan")] * 16), (9004, [1.0, 2.0]), (9005, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = 0
    for q in range(0, 3000, 50):
        score = (vectors * vectors[q]).sum(axis=1)
        score[q] = -np.inf
        best = np.lexsort((np.arange(3000), -score))[:20]
        mine = sorted(found[q])
        assert [x[0] for x in mine] == list(range(1, 21)) and mine == sorted(mine, key=lambda x: (-x[2], x[1]))
        hits += len(set(best) & {x[1] for x in mine})
    assert hits / (60 * 20) >= 0.9
    copies = [x[1] for x in sorted(found[50]) if 40 <= x[1] < 90]  # equal vectors come by id, without the query
    assert len(copies) > 10 and copies == [i for i in range(40, 90) if i != 50][: len(copies)]
    assert nearest_neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_search_leaves_most_of_a_large_table_out():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(40_000, 24))
    vectors[:9000] = vectors[0] + rng.normal(size=(9000, 24)) * 1e-3  # a crowd under one string
    forest = nearest_neighbours.PrefixForest(24, len(vectors), np.linalg.norm(vectors, axis=1).max())
    strings = forest.strings(vectors)
    forest.cut(np.bincount(strings.ravel(), minlength=len(forest.sizes)))
    run = forest.first_run[strings] + np.arange(len(vectors))[:, None] % forest.runs[strings]
    assert np.bincount(run.ravel()).max() < 2 * nearest_neighbours.RUN_VECTORS
    assert np.array_equal(np.unique(run), np.arange(run.max() + 1))
    asked = np.arange(0, 40_000, 400)
    reached = forest.reached(vectors[asked], 21)
    found = np.zeros((len(asked), len(vectors)), bool)
    for string in strings.T:
        found |= reached[:, string]
    score = vectors[asked] @ vectors.T
    score[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-score, axis=1)[:, :20]
    assert found[np.arange(len(asked))[:, None], best].mean() >= 0.9
    assert found.mean() < 0.6
