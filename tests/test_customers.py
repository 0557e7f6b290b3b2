"""Reports on customers, coupons and promotion rules, against hand-computed rows and plain loops."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

from cartlake.operators.ranking import share_of, share_starts
from cartlake.plans.coupons import coupon_recommendations, coupon_redemption_lag
from cartlake.plans.customers import abandoned_basket_recovery, customer_rfm_scores, shared_profile_alerts, store_peak_sessions
from cartlake.plans.erasure import erase_inactive
from cartlake.plans.promotions import promotion_rule_affinity, promotion_rule_performance, promotion_uplift
from cartlake.schemas import EFFECT_LANDING_SCHEMA
from cartlake.sources.tables import read_published
from tests.fixtures import LOAD_TS

SWD = "session_key string, created_at timestamp_ntz, state string, net_revenue decimal(19,2), customer_profile_fk string"
SESSIONS = ("session_id string, customer_profile_fk string, store_integration_id string, created_at timestamp_ntz, "
            "closedAt string, cancelledAt string")
COUPONS = ("redemption_id string, coupon_code string, customer_profile_fk string, session_fk string, redeemed_ts string, "
           "_file_name string, _load_ts timestamp_ntz")
START = dt.datetime(2025, 1, 1)


def test_scores_count_the_profiles_that_are_worse(spark):
    draw = random.Random(1)
    # Most profiles have one order, so equal values hold several fifths.
    rows, bought = [], defaultdict(list)
    for profile in range(300):
        for _ in range(draw.choice([1, 1, 1, 1, 2, 5])):
            day, net = draw.randrange(40), draw.choice([None, Decimal("5.00"), Decimal(draw.randrange(9000)) / 100])
            rows.append((None, START + dt.timedelta(days=day, hours=3), "closed", net, f" CP_{profile} " if day % 2 else f"cp_{profile}"))
            bought[f"cp_{profile}"].append((day, net))
    rows += [(None, START, "open", Decimal(1), "cp_x"), (None, None, "closed", Decimal(1), "cp_x"), (None, START, "closed", None, " "),
             (None, dt.datetime(1900, 1, 1), "closed", Decimal(1), "cp_x"), (None, START, "closed", Decimal(1), None)]
    found = {row.customer_profile_fk: row for row in customer_rfm_scores(spark.createDataFrame(rows, SWD), "2025-03-01").collect()}
    expected = {}
    for profile, orders in bought.items():
        nets = [net for _, net in orders if net is not None]
        newest = (START + dt.timedelta(days=max(day for day, _ in orders))).date()
        expected[profile] = ((dt.date(2025, 3, 1) - newest).days, len(orders), sum(nets) if nets else None)
    goodness = {profile: (-days, orders, (net is not None, net or 0)) for profile, (days, orders, net) in expected.items()}
    for profile, measures in expected.items():
        scores = tuple(1 + 5 * sum(other[k] < goodness[profile][k] for other in goodness.values()) // len(goodness) for k in range(3))
        assert tuple(found[profile])[1:] == (*measures, *scores)
    assert len(found) == len(expected)


def test_shares_of_few_and_no_rows(spark):
    rows = spark.createDataFrame([(None,), (1,), (1,), (2,)], "v int")
    starts = share_starts(rows, "v", 4)
    assert starts == [1, 2, 2]
    assert sorted(row[0] for row in rows.select(share_of("v", starts)).collect()) == [1, 2, 2, 4]
    assert share_starts(rows.limit(0), "v", 3) == [None, None]


def test_overlaps_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(2)
    rows = []
    for k in range(400):
        start = START + dt.timedelta(minutes=draw.randrange(0, 6 * 1440, 30))
        # From no time at all to most of a year.
        end = start + dt.timedelta(minutes=draw.choice([-30, 0, 30, 60, 90, 480, 3000, 400_000]))
        closed, cancelled = draw.choice([(str(end), "2025-01-01 00:00:00"), (" ", f"{end} UTC"), (None, str(end)), (f"{end}Z", None)])
        rows.append((f"s{k:03d}" if k % 2 else f"S{k:03d}", draw.choice(["cp_1", " CP_1", "cp_2", "cp_3"]), draw.choice(["ST1", "st1", "ST2", "ST3"]),
                     start, closed, cancelled))
    spans = [(row[1].strip().lower(), row[0], row[2], row[3], dt.datetime.fromisoformat(
        (row[4] if row[4] and row[4].strip() else row[5]).replace(" UTC", "").replace("Z", ""))) for row in rows]
    spans = [span for span in spans if span[4] >= span[3]]
    expected = set()
    for a, b in combinations(sorted(spans, key=lambda span: span[1]), 2):
        begin, end = max(a[3], b[3]), min(a[4], b[4])
        if a[0] == b[0] and a[2].lower() != b[2].lower() and begin < end:
            expected.add((a[0], a[1], b[1], a[2], b[2], begin, end))
    rows += [("n1", None, "ST1", START, "2026-01-01", None), ("n2", "cp_1", None, START, "2026-01-01", None),
             ("n3", "cp_1", "ST1", None, "2026-01-01", None), ("n4", "cp_1", "ST1", START, " ", "never")]
    found = [tuple(row) for row in shared_profile_alerts(spark.createDataFrame(rows, SESSIONS)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def _redemption(number: str, code: str | None, profile: str | None, used: str | None = None, hour: int = 0) -> tuple:
    return (number, code, profile, "s", used, "coupons.csv", LOAD_TS + dt.timedelta(hours=hour))


def test_coupon_lags(spark):
    rows = [
        _redemption("r1", "A", "p1", "2025-01-01 23:00:00 UTC"),
        _redemption("r2", " a ", "P1 ", "2025-01-03T01:00:00.000Z"),  # two dates later, the same code and profile
        _redemption("r3", "A", "p1", "2025-01-01 23:30:00 UTC"),
        _redemption("r4", "A", "p2", "2025-01-09 00:00:00 UTC"),
        _redemption("R4 ", "A", "p2", "2025-01-10 00:00:00 UTC", 1),  # the same redemption again, now a day later
        _redemption("r5", "B", "p1", "2025-01-01 00:00:00 UTC"),
        _redemption("r6", "A", None, "2025-01-01"), _redemption("r7", " ", "p1", "2025-01-01"),
        _redemption("r8", "A", "p1", "not a date"), _redemption("r9", "A", "p1", " "), _redemption("r9", "A", "p1", " "),
    ]
    found = {row.coupon_code: tuple(row)[1:] for row in coupon_redemption_lag(spark.createDataFrame(rows, COUPONS)).collect()}
    assert found == {"A": (2, 1, 2, 1.0, 2), "B": (1, 0, 0, None, None)}


def _effect(number: int, session: str, name: str | None, value: str = "1", kind: str = "setDiscountPerItem", hour: int = 0) -> tuple:
    return (f"e{number}", session, None, None, kind, name, value, "effects.csv", LOAD_TS + dt.timedelta(hours=hour))


def test_rule_performance(spark):
    effects = [
        _effect(1, "s1", "Spring"), _effect(2, "S1 ", " SPRING", "2.50"), _effect(3, "s1", "Spring", "9", "showNotice"),
        _effect(4, "s2", "spring", "free"), _effect(5, "gone", "Spring"), _effect(6, "s1", "Club"), _effect(6, "s1", "Club", "3", hour=1),
        _effect(7, "s3", None, kind="showNotice"), _effect(8, "s2", "  ", kind="showNotice"),
        _effect(9, "s3", "old name"), _effect(9, "s3", "old name x"),  # equal but for the name: the greater one counts
    ]
    swd = [("s1", START, "closed", Decimal(10), None), ("s2", START, "open", None, None), ("s3", START, "closed", None, None)]
    found = {row.rule_name: tuple(row)[1:] for row in promotion_rule_performance(
        spark.createDataFrame(effects, EFFECT_LANDING_SCHEMA), spark.createDataFrame(swd, SWD)).collect()}
    assert found == {
        "spring": (5, 3, 1, Decimal("4.50"), Decimal(10)),
        "Club": (1, 1, 1, Decimal(3), Decimal(10)),
        None: (2, 2, 1, Decimal(0), None),
        "old name x": (1, 1, 1, Decimal(1), None),
    }


def test_rules_applied_together(spark):
    draw = random.Random(3)
    names = ["Ärger", "b", "B2", "c", "rare"]
    sessions = {f"s{k}": {draw.choice(names[:4]) for _ in range(draw.randint(1, 4))} for k in range(300)}
    sessions["s1"] = set(names)  # one session with every rule, many times over
    effects = [_effect(1000 * k + n, session.upper() if n % 2 else session, rule.upper() if n % 3 else rule)
               for k, (session, rules) in enumerate(sessions.items()) for n, rule in enumerate(sorted(rules) * (40 if k == 1 else 2))]
    effects.append(_effect(-1, "s5", None))
    found = {(row.rule_a.lower(), row.rule_b.lower()): (row.sessions, row.lift) for row in promotion_rule_affinity(
        spark.createDataFrame(effects, EFFECT_LANDING_SCHEMA), min_share=0.01).collect()}
    reached = Counter(rule for rules in sessions.values() for rule in rules)
    together = Counter(pair for rules in sessions.values() for pair in combinations(sorted(rules - {"rare"}), 2))
    assert {frozenset(pair): value for pair, value in found.items()} == {
        frozenset(rule.lower() for rule in pair): (n, n * 300 / (reached[pair[0]] * reached[pair[1]])) for pair, n in together.items()}
    assert all(a < b for a, b in ((row.rule_a, row.rule_b) for row in promotion_rule_affinity(
        spark.createDataFrame(effects, EFFECT_LANDING_SCHEMA)).collect()))


def test_uplift_compares_like_with_like(spark):
    draw = random.Random(7)
    swd = SWD + ", channel string, number_of_cart_items int"
    rows = [(f"s{k}", START + dt.timedelta(days=draw.randrange(60)), draw.choice(["closed", "open", None]),
             draw.choice([None, Decimal(draw.randrange(100))]), None, draw.choice(["Online", "Offline"]), draw.choice([None, 1])) for k in range(200)]
    rows.append(("s900", None, "closed", Decimal(1), None, "Online", 1))
    applied = {(rule, f"s{draw.randrange(200)}") for rule in ("x", "Y") for _ in range(70)} | {("alone", "s900"), ("gone", "s901")}
    effects = [_effect(k, session, rule) for k, (rule, session) in enumerate(sorted(applied) * 2)]
    found = {row.rule_name: tuple(row)[1:] for row in promotion_uplift(
        spark.createDataFrame(effects, EFFECT_LANDING_SCHEMA), spark.createDataFrame(rows, swd)).collect()}
    groups = defaultdict(list)
    for key, created, state, net, _, channel, items in rows[:-1]:
        groups[channel, created.month, items].append((key, state == "closed", float(net or 0)))
    for rule in ("x", "Y"):
        ours, others = [], []
        for sessions in groups.values():
            having = [row for row in sessions if (rule, row[0]) in applied]
            lacking = [row for row in sessions if (rule, row[0]) not in applied]
            if having and lacking:
                ours += having
                others += [tuple(sum(row[k] for row in lacking) / len(lacking) for k in (1, 2))] * len(having)
        n = len(ours)
        expected = (n, sum(row[1] for row in ours) / n, sum(row[0] for row in others) / n,
                    sum(row[2] for row in ours) / n, sum(row[1] for row in others) / n)
        assert all(abs(a - b) < 1e-9 for a, b in zip(found[rule], expected, strict=True))
    assert set(found) == {"x", "Y"}


SILVER = SESSIONS + ", state string, channel string, total_usd decimal(18,2)"


def test_baskets_find_the_next_purchase(spark):
    draw = random.Random(8)
    rows = [(f"s{k}", draw.choice(["p1", " P1", "p2", None, ""]), None, START + dt.timedelta(hours=draw.randrange(0, 400, 4)), None, None,
             draw.choice(["closed", "open", None, "cancelled", "open"]), draw.choice(["Online", "Offline"]), draw.choice([None, Decimal(5)])) for k in range(250)]
    rows += [("t1", "p1", None, None, None, None, "open", "Online", None), ("t2", "p3", None, START, None, None, "open", "Online", None)]
    expected, dollars = Counter(), Counter()
    for _, profile, _, created, _, _, state, channel, usd in rows:
        if profile and profile.strip() and created and state != "closed":
            bought = min(((row[3], row[0], row[7]) for row in rows if row[1] and row[1].strip().lower() == profile.strip().lower()
                          and row[6] == "closed" and row[3] > created), default=None)
            key = (channel, bought and bought[2], bought and (bought[0].date() - created.date()).days)
            expected[key] += 1
            dollars[key] += usd or 0
    found = abandoned_basket_recovery(spark.createDataFrame(rows, SILVER)).collect()
    assert {tuple(row)[:3]: row.baskets for row in found} == expected
    assert {tuple(row)[:3]: row.basket_usd or 0 for row in found} == dollars


def test_peaks_equal_a_count_at_every_start(spark):
    draw = random.Random(9)
    rows = []
    for k in range(200):
        start = START + dt.timedelta(minutes=draw.randrange(0, 5000, 20))
        end = start + dt.timedelta(minutes=draw.choice([-20, 0, 20, 40, 300, 4000]))
        rows.append((f"s{k}", None, draw.choice(["ST1", "st1 ", "ST2", None]), start, str(end), None, "open", draw.choice(["Offline"] * 4 + ["Online"]), None))
    rows.append(("t1", None, "ST1", START, " ", None, "open", "Offline", None))
    spans = [(row[2].strip().lower(), row[3], dt.datetime.fromisoformat(row[4])) for row in rows[:-1] if row[2] and row[7] == "Offline"]
    spans = [span for span in spans if span[2] > span[1]]
    peaks: dict = {}
    for store, at, _ in sorted(spans, key=lambda span: span[1]):
        running = sum(other == store and start <= at < end for other, start, end in spans)
        if running > peaks.get((store, at.date()), (0,))[0]:
            peaks[store, at.date()] = (running, at)
    found = store_peak_sessions(spark.createDataFrame(rows, SILVER)).collect()
    assert {(row.store_integration_id.strip().lower(), row.session_date): (row.peak_sessions, row.peak_at) for row in found} == peaks
    assert len(found) == len(peaks) and {row.store_integration_id for row in found} == {"st1 ", "ST2"}


def test_suggestions_equal_brute_force(spark):
    draw = random.Random(10)
    codes = [f"C{k:02d}" for k in range(15)]
    has = {f"p{k}": set(draw.choices(codes, weights=range(1, 16), k=draw.choice([1, 1, 2, 3, 9]))) for k in range(80)}
    has["till"] = set(codes[:-1])
    rows = [_redemption(f"{profile}-{code}-{n}", code.lower() if n else f" {code}", profile.upper() if n else profile, "not a date")
            for profile, own in has.items() for code in own for n in range(2)]
    bonds = Counter(pair for own in has.values() for a, b in combinations(sorted(own), 2) for pair in ((a, b), (b, a)))
    expected = set()
    for profile, own in has.items():
        scores = sorted((-max(bonds[a, code] for a in own), code) for code in codes if code not in own)
        expected |= {(profile, k, code, -score) for k, (score, code) in enumerate(scores[:5], 1) if score < 0}
    assert {tuple(row) for row in coupon_recommendations(spark.createDataFrame(rows, COUPONS)).collect()} == expected


def test_erasure_forgets_only_inactive_profiles(spark, tmp_path):
    rows = [_redemption("r1", "A", "old"), _redemption("r2", "A", " OLD "), _redemption("r2", "A", " OLD "), _redemption("r3", "A", "seen", hour=-5),
            _redemption("r4", "A", None), _redemption("r5", "A", " ")]
    effects = [("e1", "s1", "SEEN", None, None, None, None, "effects.csv", LOAD_TS + dt.timedelta(days=9)),
               ("e2", "s1", "old", None, None, None, None, "effects.csv", LOAD_TS)]
    tables = {"coupons": spark.createDataFrame(rows, COUPONS), "effects": spark.createDataFrame(effects, EFFECT_LANDING_SCHEMA)}
    since, root = str(LOAD_TS + dt.timedelta(days=1)), str(tmp_path)
    assert sorted(map(tuple, erase_inactive(tables, root, since).collect())) == [
        ("coupons", "coupons.csv", 3, 1), ("effects", "effects.csv", 1, 1)]
    cleaned = {name: df for name, df in read_published(spark, root).items() if name in tables}
    assert sorted((row.redemption_id, row.customer_profile_fk or "") for row in cleaned["coupons"].collect()) == [
        ("r1", ""), ("r2", ""), ("r2", ""), ("r3", "seen"), ("r4", ""), ("r5", " ")]
    assert cleaned["coupons"].columns == tables["coupons"].columns
    assert erase_inactive(cleaned, root, since).count() == 0
