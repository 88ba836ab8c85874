"""Secret spans on invented credentials; none of them is real."""

import random
import re

import numpy as np

from clicktrail.llm import secrets


def plain_matches(text):
    """The patterns as stated: match first, then drop what is too short."""
    found = []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for kind, pattern, group, least in (("assign", f"(?ai:{assign})", 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)):
        found += [(m.start(), m.end(), kind) for m in re.finditer(pattern, text) if len(m.group(group)) >= least]
    return sorted(found, key=lambda s: (s[0], ("assign", "access", "hex").index(s[2])))


def made_up(rng, length, letters="0123456789abcdef"):
    return "".join(rng.choice(letters) for _ in range(length))


def texts():
    rng = random.Random(4)
    words = lambda: " ".join(rng.choice(("the", "für", "tokens", "a1", "internationalization")) for _ in range(rng.randint(0, 12)))
    out = [None, "", "token: token: abcdefgh", "PASSWORD = 'short' secret=\"longenough1\"", "é🙂 api_key:12345678", "AKIAAKIAAKIA12345", "ſecret=abcdefgh1"]
    for _ in range(300):
        kind = rng.randint(0, 4)
        middle = (f"password={made_up(rng, 18)}", f'token = "{made_up(rng, 40)}"', "AKIA" + made_up(rng, 16, "ABCDEFGH2345"), f"see mail{rng.randint(0, 99)}.example.com/info", f"{rng.randint(10**15, 10**16)}")[kind]
        out.append(f"{words()} {middle} {words()}")
    return out


def test_patterns_stay_and_masks_cover(spark):
    made = texts()
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(made)], "doc_id long, text string, secrets int")
    network = secrets.fit(frame)
    found = secrets.find_secrets(frame, network)
    rows = {r.doc_id: [(s.start, s.end, s.kind) for s in r.secrets] for r in found.collect()}
    for i, text in enumerate(made):
        assert [s for s in rows[i] if s[2] != "model"] == plain_matches(text or "")
    for r in secrets.mask_secrets(found).collect():
        want, done = "", 0
        for start, end, _ in rows[r.doc_id]:
            if start >= done:
                want += made[r.doc_id][done:start] + "[secret]"
            done = max(done, end)
        assert (r.text or "") == want + (made[r.doc_id] or "")[done:]


def test_network_tells_unseen_findings_apart():
    rng = random.Random(9)
    made = [f"{rng.choice(('key', 'use', 'so'))} {made_up(rng, 36)} then" for _ in range(300)]
    made += [f"write to mail{rng.randint(0, 999)}.example.com/page-{rng.randint(0, 99)} then" for _ in range(300)]
    spans = [secrets.CANDIDATE.search(t).span() for t in made]
    codes = np.array([list(secrets.window(t, *s)) for t, s in zip(made, spans)], np.uint8)
    truth = np.repeat([1.0, 0.0], 300)
    held = np.arange(600) % 3 == 0
    network = secrets.train(codes[~held], truth[~held])
    said = network.probability(codes[held]) >= network.threshold
    assert said[truth[held] == 1].mean() >= 0.95 and said[truth[held] == 0].mean() <= 0.05


def test_every_candidate_is_learned_from(spark, monkeypatch):
    """All windows reach a pass or the calibration, in however many groups."""
    monkeypatch.setattr(secrets, "GROUP", 2000)
    rng = random.Random(11)
    made = [f"key = {made_up(rng, 32)} then" for _ in range(3500)] + [f"write to mail{i}.example.com/page-{i} then" for i in range(3500)]
    seen, learned = spark.sparkContext.accumulator(0), secrets.learn

    def counted(state, windows, truth, seed):
        seen.add(len(truth))
        return learned(state, windows[:64], truth[:64], seed)

    monkeypatch.setattr(secrets, "learn", counted)
    monkeypatch.setattr(secrets, "PASSES", 1)
    held, calibrated = [], secrets.calibrate
    monkeypatch.setattr(secrets, "calibrate", lambda net, scores, real, counts: held.append(counts.sum()) or calibrated(net, scores, real, counts))
    secrets.fit(spark.createDataFrame([(t,) for t in made], "text string"))
    assert seen.value + held[0] == 7000


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert secrets.fit(empty) is None
    assert secrets.find_secrets(empty, None).collect() == []
