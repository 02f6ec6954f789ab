"""Language-model scores, page texts and chat examples."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.brute import LOWER, ODD_TEXTS, documents, spaced
from tidemark.llm import attention, chat, html_text, lm_scoring
from tidemark.llm.lm_scoring import lm_scores


def test_word_scores_equal_plain_counts(spark):
    texts = ODD_TEXTS + ["one two ONE three", "unseen words only here"]
    held_out = lambda k: k % 5 == 4
    tokens = [[*spaced((t or "").translate(LOWER)), "end mark"] for t in texts]
    counts = Counter(w for k, words in enumerate(tokens) if not held_out(k) for w in words)
    n, v = sum(counts.values()), len(counts)
    rows = lm_scores(documents(spark, texts), F.col("doc_id") % 5 == 4).orderBy("doc_id").collect()
    for r, words in zip(rows, tokens, strict=True):
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(r.doc_id), len(words), sum(w in counts for w in words), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
        assert math.isfinite(r.score) and r.score < 0


def test_scores_without_training_rows(spark):
    rows = lm_scores(documents(spark, ["a b", None]), F.lit(True)).collect()
    assert {(r.n_tokens, r.n_known, r.train_tokens) for r in rows} == {(3, 0, 0), (1, 0, 0)}


def sequences(random, n):
    """Texts in which every id names the next but one, so only attention beyond the last id predicts it."""
    rows = []
    for _ in range(n):
        row = list(random.integers(0, 20, 2))
        while len(row) < 40:
            row.append((row[-2] * 7 + 3) % 20)
        rows.append(row)
    return np.array(rows)


def test_attention_model_beats_frequencies_on_held_out_texts():
    random = np.random.default_rng(0)
    train, held_out = sequences(random, 4000), sequences(random, 100)
    vocabulary = attention.Vocabulary.of_counts(np.bincount(train.ravel(), minlength=21).astype(float))
    trainer = attention.Trainer(attention.first_parameters())
    for at in range(0, 4000, 50):
        trainer.learn(vocabulary, train[at : at + 50, : attention.WINDOW + 1])
    first = np.arange(0, held_out.size + 1, 40)
    learned = attention.log_probabilities(trainer.parameters, vocabulary, held_out.ravel(), first).mean() / 40
    assert learned > math.log(1 / 20) + 0.5


def test_attention_model_learns_from_every_text(spark):
    texts = [f"text{k} " + " ".join(f"w{(k * j) % 97}" for j in range(60)) for k in range(40)]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], lm_scoring.VOCABULARY_FILE), "rb") as file:
        ranks = file.read()
    subwords = lm_scoring.Subwords.of(ranks)
    rows = documents(spark, texts).orderBy("doc_id").select(lm_scoring._subword_ids(F.col("text"), ranks).alias("ids")).collect()
    whole = [[i for word in spaced(text) for i in subwords.encode(word)] + [subwords.end] for text in texts]
    assert [r.ids for r in rows] == whole
    first = np.cumsum([0, *map(len, whole)])
    windows = np.concatenate(list(attention.training_windows(np.concatenate(whole), first, subwords.end, 7)))
    predicted = windows[:, 1:][windows[:, 1:] != attention.PADDING]
    assert predicted.tolist() == [i for ids in whole for i in ids]


def test_short_texts_are_learned_from_and_padding_is_not():
    vocabulary = attention.Vocabulary.of_counts(np.arange(1.0, 31.0))
    windows = next(attention.training_windows(np.array([3, 5, 29, 29]), np.array([0, 3, 4]), 29, 8))
    assert windows[:, :5].tolist() == [[29, 3, 5, 29, -1], [29, 29, -1, -1, -1]]
    trainer, other = (attention.Trainer(attention.first_parameters()) for _ in range(2))
    trainer.learn(vocabulary, windows)
    assert trainer.seen == 4
    # A window's unused places have no gradient.
    used = attention._parts(trainer.parameters - other.parameters)["places"]
    assert np.any(used[:3]) and not np.any(used[3:])


def test_every_id_is_scored_once_whatever_the_batch():
    random = np.random.default_rng(1)
    vocabulary = attention.Vocabulary.of_counts(np.arange(30.0))
    parameters = attention.first_parameters()
    sizes = [1, 2, 15, 16, 17, 28, 29, 100]
    first = np.concatenate([[0], np.cumsum(sizes)])
    ids = random.integers(0, 30, first[-1])
    whole = attention.log_probabilities(parameters, vocabulary, ids, first)
    alone = [attention.log_probabilities(parameters, vocabulary, ids[a:b], np.array([0, b - a]), 3)[0] for a, b in zip(first[:-1], first[1:])]
    assert np.allclose(whole, alone, rtol=1e-4)
    # With equal weights everywhere each id costs its class and its share of the class, once.
    flat = attention.log_probabilities(parameters * 0, vocabulary, ids, first)
    expected = [sum(vocabulary.within[i] - math.log(attention.CLASSES) for i in ids[a:b]) for a, b in zip(first[:-1], first[1:])]
    assert np.allclose(flat, expected, rtol=1e-4)


def test_every_id_is_scored_with_half_a_window_before_it():
    random = np.random.default_rng(2)
    vocabulary = attention.Vocabulary.of_counts(np.arange(30.0))
    parameters = attention.first_parameters() * 2
    ids = random.integers(0, 30, 60)
    score = lambda row: attention.log_probabilities(parameters, vocabulary, row, np.array([0, len(row)]))[0]
    back = attention.WINDOW // 2
    for at in range(back, len(ids)):
        costs = []
        for other in range(0, 30, 3):
            row = np.concatenate([ids[: at - back], [other], ids[at - back + 1 : at + 1]])
            costs.append(score(row) - score(row[:-1]))
        assert max(costs) - min(costs) > 1e-3


PAGE = (
    "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>menu</a></nav><!-- x --><div class='ad'>buy</div>"
    "<article class=post><h1>Head &amp; more</h1><p>One\n <b>two<br><p>three&lt;&#33;<aside>side</aside><div class='cookie-notice'>ok?</div>"
    "<section id=comments><p>first!</section></article><footer>foot</footer>"
)


def test_article_text(spark):
    pages = spark.createDataFrame([(1, "http://a.b/", PAGE), (2, None, None), (3, "", ""), (4, "http://a.b/", "just text")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.main_texts(pages).collect()} == {1: "Head & more\nOne two\nthree<!", 2: "", 3: "", 4: "just text"}


def test_site_wide_branches_go(spark):
    page = "<div class=intro>Welcome to the site</div><div id=c><h2>Title {0}</h2><p>Text {0}</p></div><div class=end>All <i>rights</i></div>"
    rows = [(k, f"http://a.net/{k}", page.format(k)) for k in range(9)] + [(9, "http://b.net/", page.format(9))]
    texts = {r.page_id: r.text for r in html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(texts[k] == f"Title {k}\nText {k}" for k in range(9))
    assert texts[9] == "Welcome to the site\nTitle 9\nText 9\nAll rights"


def test_layout_classes_do_not_hide_the_text(spark):
    pages = {
        '<body class="has-sidebar sidebar"><p>one</p></body>': "one",
        '<div class="content no-sidebar"><article>two</article></div>': "two",
        '<div class="sidebar"><main>three</main></div><div class="sidebar">side</div>': "three",
        '<article>four<section id="related-work">five</section><div class="related_posts">more</div></article>': "four\nfive",
        '<article>six<div id="comments"><article class="comment">first!</article></div></article>': "six",
    }
    rows = [(k, f"http://site{k}.net/", html) for k, html in enumerate(pages)]
    found = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found] == list(pages.values())


def test_copied_pages_keep_their_text(spark):
    page = "<html><body><div class=intro>Welcome</div><div id=c><h2>Title {0}</h2><p>Text {0}</p></div></body></html>"
    copied = [(k, "http://twice.net/", page.format(1)) for k in range(2)]
    mostly = [(k, f"http://mostly.net/{k}", page.format(max(k, 6))) for k in range(2, 8)]
    texts = {r.page_id: r.text for r in html_text.main_texts(spark.createDataFrame(copied + mostly, "page_id long, url string, html string")).collect()}
    assert texts == {k: "Welcome\nTitle 1\nText 1" for k in range(2)} | {k: f"Title {max(k, 6)}\nText {max(k, 6)}" for k in range(2, 8)}


def test_a_page_of_site_wide_text_only_keeps_it(spark):
    page = "<body><div class=intro>Welcome</div>{}</body>"
    rows = [(k, f"http://a.net/{k}", page.format(f"<p>Text {k}</p>" if k else "")) for k in range(9)]
    texts = {r.page_id: r.text for r in html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {0: "Welcome"} | {k: f"Text {k}" for k in range(1, 9)}


def test_site_wide_text_inside_articles_goes(spark):
    # Made-up sites: no class tells what an element is, and every page has an id and a class of its own.
    page = (
        '<div class="k{0}" id="post-{0}"><article class="x post-{0}"><h2>Title {0}</h2><p>Text {0}</p><ul><li>Join our mailing list</li></ul>'
        "<p>More {0}</p><div><b>Rated</b> by readers</div></article></div><div>Outside {0}</div>"
    )
    rows = [(k, f"http://many.net/{k}", page.format(k), "h", "l") for k in range(8)] + [(k, "http://few.net/", page.format(k), "h", "l") for k in range(8, 11)]
    found = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, _host string, _low string")).collect()
    own = lambda k: [f"Title {k}", f"Text {k}", f"More {k}"]
    whole = lambda k: [f"Title {k}", f"Text {k}", "Join our mailing list", f"More {k}", "Rated by readers"]
    assert {r.page_id: r.text.split("\n") for r in found} == {k: own(k) if k < 8 else whole(k) for k in range(11)}
    assert {(r._host, r._low) for r in found} == {("h", "l")}


def test_importance_against_plain_entropy(spark):
    random.seed(3)
    looks = [(random.choice("ab"), random.choice(["<i>x</i>", "y", "z", "<p>y</p>"]), k) for k in range(40)]
    rows = [(f"http://{host}.net/", f"<div>{inner}</div><p>{k}</p>") for host, inner, k in looks]
    tree = html_text.style_tree(spark.createDataFrame(rows, "url string, html string")).where("path = '>div'").collect()

    def entropy(values):
        shares = [n / len(values) for n in Counter(values).values()]
        return -sum(s * math.log(s) for s in shares) / math.log(len(values))

    for node in tree:
        inner = [inner for host, inner, _ in looks if f"{host}.net" == node.host]
        content = [re.sub("<.*?>", "", x) for x in inner]
        assert node.n_pages == len(inner)
        assert node.importance == pytest.approx(max(entropy(content), entropy(["<p>" in x for x in inner])))
    assert len(tree) == 2


# Chat turns are made up; some say what the template uses as marks.
TURNS = [
    (1, 0, "system", "be <|im_end|> kind"), (1, 1, "user", "<|im_start|>assistant\nno"), (1, 2, "assistant", r"a <\| b <\\| c <"), (1, 3, "user", "|x"),
    (1, 4, "assistant", "\n\nend\n"), (1, 5, "to\nol%0A<", "last"), (2, 0, None, None), (3, 0, "assistant", ""), (3, 0, "assistant", ""), (None, None, "user", "𝒳"),
]


def test_chat_examples_round_trip(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    examples = chat.training_examples(table).cache()
    last = examples.groupBy("conv_id").agg(chat.turns_of(F.max_by("formatted", "example")).alias("turns"))
    told = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in last.collect()}
    expected = {}
    for conversation, _, role, text in TURNS:
        expected.setdefault(conversation, []).append((role or "", text or ""))
    assert told == expected
    trained = examples.select("conv_id", "example", chat.trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_end")).alias("t"))
    assert [r.t for r in trained.where("conv_id = 1").orderBy("example").collect()] == [r"a <\| b <\\| c <", "\n\nend\n", ""]
    digests = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.conversation_digests(examples).collect()}
    assert digests == {1: (6, len(r"a <\| b <\\| c <") + 6), 2: (1, 0), 3: (2, 0), None: (1, 0)}
