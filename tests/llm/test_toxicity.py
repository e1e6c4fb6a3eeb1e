"""The toxicity network on made-up texts: held-out accuracy, slopes, and long texts."""

import os

import numpy as np
import pytest

from lexiclass.llm import toxicity
from lexiclass.llm.toxicity import WINDOW, ToxicityNetwork, fit_network, read_words, score_texts, score_toxicity

# Invented insults, so that the tests need no real ones.
BAD = ["flurgwit", "snorbag"]


def made_up_texts(n, seed, n_words=90):
    random = np.random.default_rng(seed)
    usual = ["".join(random.choice(list("aeiobdklmnrst"), 5)) for _ in range(400)]
    texts, labels = [], np.arange(n) % 3 == 0
    for toxic in labels:
        words = list(random.choice(usual, n_words))
        if toxic:
            words[random.integers(n_words)] = f"{random.choice(BAD).title()}!"
        texts.append(" ".join(words))
    return texts, labels.astype(int).tolist()


@pytest.fixture(scope="module")
def network(spark):
    return fit_network(spark.createDataFrame(list(zip(*made_up_texts(900, 1))), "text string, label int"))


def test_unseen_texts_are_told_apart(network):
    texts, labels = made_up_texts(300, 2)
    scores = score_texts(network, texts)
    assert np.mean((scores >= toxicity.TOXIC_SCORE) == np.array(labels)) > 0.97


def test_a_word_counts_wherever_it_stands_in_a_long_text(network, monkeypatch):
    clean = " ".join(t for t, label in zip(*made_up_texts(300, 1)) if not label)
    monkeypatch.setattr(toxicity, "PART", 8192)
    assert score_texts(network, [clean])[0] < toxicity.TOXIC_SCORE
    for at in (0, 8180, len(clean) // 2, len(clean)):
        at = clean.rfind(" ", 0, at) + 1
        assert score_texts(network, [f"{clean[:at]}snorbag {clean[at:]}"])[0] >= toxicity.TOXIC_SCORE


def test_windows_cover_every_word():
    words = read_words([b"", b"one", b"Uno due " * 40, "été, 3x".encode()])
    assert words.text.tolist() == [0, 1, 2, 2, 2, 2, 3]
    assert len(words.hashes) == 5
    assert (words.windows[0] == 5).all() and (words.windows[1, 1:] == 5).all()
    assert (words.windows[2:6] < 5).sum() == 4 * WINDOW


def test_slopes_equal_small_differences():
    words = read_words([b"some words make a text", b"and other words another"])
    labels = np.array([1.0, 0.0])
    network = ToxicityNetwork(words.hashes[:3])
    network.weights = {name: w.astype(float) for name, w in network.weights.items()}
    network.weights["attention"] += 0.3
    before = {name: w.copy() for name, w in network.weights.items()}

    def loss():
        scores = network.score_windows(words)
        return -np.mean(np.where(labels == 1, np.log(scores), np.log(1 - scores)))

    squares = {name: np.zeros_like(w) for name, w in before.items()}
    with np.errstate(invalid="ignore", divide="ignore"):
        network.learn(words, np.arange(2), labels, squares)
    random = np.random.default_rng(0)
    for name, weights in before.items():
        network.weights = {other: w.copy() for other, w in before.items()}
        places = np.argwhere(squares[name] > 1e-12)
        for at in map(tuple, random.permutation(places)[:5]):
            values = []
            for change in (1e-3, -1e-3):
                network.weights[name][at] = weights[at] + change
                values.append(loss())
            network.weights[name][at] = weights[at]
            assert abs(values[0] - values[1]) / 2e-3 == pytest.approx(squares[name][at] ** 0.5, rel=0.05, abs=1e-5)


def test_unusual_rows_have_scores(spark, network):
    rows = [(1, None, 0.5), (1, "", 0.5), (None, "\n\t", 0.5), (4, "x" * 600_000, 0.5)]
    scored = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score double"), network)
    assert scored.columns == ["doc_id", "text", "score"]
    scores = [r.score for r in scored.collect()]
    assert len(scores) == 4 and all(0 <= s < 0.3 for s in scores[:3]) and 0 <= scores[3] <= 1
    assert score_toxicity(scored.limit(0), network).count() == 0


def test_no_labels_give_one_low_score(spark):
    untrained = fit_network(spark.createDataFrame([], "text string, label int"))
    assert (score_texts(untrained, ["some text", None]) < 0.3).all()


def test_held_out_documents_are_found(spark):
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    found = (toxicity.document_toxicity(spark, sf01).where("held_out").join(labels, "doc_id")
             .select("score", "predicted", "toxic").toPandas())
    clean = found[found.toxic == 0]
    order = found.score.rank()
    n_toxic = (found.toxic == 1).sum()
    auc = (order[found.toxic == 1].sum() - n_toxic * (n_toxic + 1) / 2) / (n_toxic * len(clean))
    # About a tenth of the toxic labels stand on texts without any sign of it.
    assert auc > 0.9 and clean.predicted.mean() < 0.03
