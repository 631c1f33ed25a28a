"""History tables, monthly counts and change bursts against plain Python over small rows."""

from __future__ import annotations

import datetime as dt
import random
from firmlink.streaming import upserts

CLIENTS = "numero_personne_host string, raisoc1_nom string, raisoc2_prenom string, sigle string, no_rgcom string, centr_imm string, time string, categ string"
COMPANIES = "bilid string, denomination string, sigle string, rc string, tribunal string, ice string, date_technique string"
CITIES = "ville string, code_ville string"
START = dt.datetime(2020, 1, 1)


def _clients(spark, seed=1, rows=300):
    rnd = random.Random(seed)
    made = []
    for _ in range(rows):
        at = START + dt.timedelta(days=rnd.randint(0, 400))
        # One account holds a third of all rows.
        made.append((rnd.choice(["0", "1", "2", "3", None]) if rnd.random() < 0.7 else "0", rnd.choice(["A", "b "]), "", None, "1", rnd.choice(["7", None]),
                     rnd.choice([str(at), str(at.date()), None, "soon"]), rnd.choice(["1", "3", None])))
    return made, spark.createDataFrame(made, CLIENTS)


def _read(text):
    return None if text in (None, "soon") else dt.datetime.fromisoformat(text)


def _intervals(rows):
    """Per client the (start, name, register key) of its intervals."""
    states = {}
    for client, name, _, _, _, court, time, _ in rows:
        if client is not None and _read(time):
            # The name's parts are trimmed, the register key is null without a court.
            state = (name.strip().lower(), None if court is None else "1" + court)
            key = (client, _read(time))
            states[key] = min(states.get(key, state), state, key=lambda s: (s[0], s[1] is None, s[1] or ""))
    out = {}
    for (client, at), state in sorted(states.items(), key=lambda s: s[0]):
        if not out.get(client) or out[client][-1][1:] != state:
            out.setdefault(client, []).append((at, *state))
    return out


def test_bursts_do_not_depend_on_batches(spark, tmp_path):
    rows, clients = _clients(spark, seed=3, rows=120)
    clients.repartition(7).write.parquet(str(tmp_path / "versions"))
    times = {}
    for client, *_, time, _ in rows:
        if client is not None and _read(time):
            times.setdefault(client, set()).add(_read(time))
    expected = set()
    for client, own in times.items():
        burst = []
        for at in [*sorted(own), dt.datetime.max]:
            if burst and at - burst[-1] > dt.timedelta(days=5):
                if len(burst) > 1:
                    expected.add((client, burst[0], burst[-1], len(burst)))
                burst = []
            burst.append(at)
    for files in (1, 100):
        stream = upserts.table_stream(spark, str(tmp_path / "versions"), clients.schema, files)
        got = upserts.change_bursts_stream(stream, str(tmp_path / f"state{files}"), str(tmp_path / f"checkpoint{files}"), "5 days")
        assert {tuple(r) for r in got.collect()} == expected
