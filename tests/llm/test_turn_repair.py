"""Conversation repair against a search through all edits.  All turns are made up for the test."""

import hashlib
import itertools
import random
import re

from clicktrail.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_audit(rows):
    """Every sequence of edits, cheapest and then alphabetically first."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        said = re.sub("[ \t-\r]+$", "", text)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    best = None
    edits = [["D"] + [i + e for i in ("", "I") for e in ("K", "Ru", "Ra")] for _ in rows]
    for chosen in itertools.product(*edits):
        if any(f in ("blank", "duplicate") and e != "D" for f, e in zip(faults, chosen)):
            continue
        for start in itertools.product("ua", repeat=sum(e.startswith("I") for e in chosen)):
            for last in ("", "u", "a", "ua"):
                inserted, out, cost, letters = iter(start), [], 3 * len(last), ""
                for (_, role, text), edit, fault in zip(rows, chosen, faults):
                    if edit.startswith("I"):
                        out.append(({"u": "user", "a": "assistant"}[next(inserted)], ""))
                        cost, letters, edit = cost + 3, letters + "I", edit[1:]
                    letters += edit[0]
                    cost += 4 if edit == "D" else 3 * (fault == "truncated") + 3 * (edit != "K")
                    if edit != "D":
                        out.append(({"K": role, "Ru": "user", "Ra": "assistant"}[edit], text))
                out += [({"u": "user", "a": "assistant"}[i], "") for i in last]
                found = (cost, letters + "I" * len(last), "\n".join(f"{r}:{t}" for r, t in out))
                if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or " " for r, _ in out)) and (best is None or found < best):
                    best = found
    return best[0], best[1], hashlib.sha256(best[2].encode()).hexdigest(), [faults.count(f) for f in ("blank", "duplicate", "truncated")]


def test_random_conversations_against_all_edits(spark):
    rng = random.Random(5)
    talks = {}
    for conv in range(250):
        roles = ["system", "user", "assistant", "user", "assistant", "tool", ""]
        talks[conv] = [(rng.choice([None, i, i, i]), rng.choice(roles), rng.choice(["Yes.", "No!", "and then", " \t", f"t{i}?", f"u{i}."])) for i in range(rng.randint(1, 4))]
    rows = [(c, *row) for c, talk in talks.items() for row in talk]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA)
    audits = turn_repair.audit_conversations(frame)
    got = {r.conv_id: r for r in audits.collect()}
    assert set(got) == set(talks)
    for conv, talk in talks.items():
        row = got[conv]
        assert (row.cost, row.audit, row.repaired_sha256, [row.blank, row.duplicate, row.truncated]) == plain_audit(talk), talk
    repaired = {}
    for row in turn_repair.repaired_turns(frame, audits).orderBy("conv_id", "place").collect():
        repaired.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    for conv, row in got.items():
        assert hashlib.sha256("\n".join(repaired.get(conv, [])).encode()).hexdigest() == row.repaired_sha256


def test_long_conversation_uses_its_file(monkeypatch):
    results = []
    for kept in (1 << 20, 64):
        monkeypatch.setattr(turn_repair, "KEPT_BYTES", kept)
        rng, talk = random.Random(3), turn_repair.Conversation(1)
        for i in range(3000):
            talk.add(i, rng.choice(["user", "assistant"]), f"turn {i}.", rng.choice([0, 0, 0, 1, 3]))
        results.append(talk.result())
    assert results[0] == results[1] and len(results[0][7]) >= 3000


def test_odd_rows(spark):
    rows = [(1, None, None, None), (2, 5, "user", None), (2, 9, None, "Hello."), (3, 0, "user", "Hi."), (3, 0, "user", "Hi."), (3, 2, "assistant", "Yes." * 100_000)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", cost string")
    got = {r.conv_id: tuple(r)[1:8] for r in turn_repair.audit_conversations(frame).collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, ""), 2: (3, 1, 0, 0, 1, 8, "DD"), 3: (1, 0, 1, 0, 1, 4, "KDK")}
    assert turn_repair.audit_conversations(frame.limit(0)).count() == 0
