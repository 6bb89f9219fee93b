"""Personal data and secrets, compared with plain patterns in Python. All finds are made up."""

import base64
import json
import random
import re
from hashlib import sha256

from rows import ODD_TEXTS, documents

from churnscope.llm import personal_data, secret_scan

TEXTS = [
    "a.b@c.d.e._x@y..z q@w.e. a@b@c.d @x.y a@-.- a@b.com_x@c.org",
    "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255 1.2.3",
    "4111 1111 1111 1111 4111-1111-1111-1111  4111  1111 1111 1111 1 5500000000000005",
    "+1 (415) 555-0100 or +49 30 1234567890123 or +1 2 é😀 a@b.co",
    "1 " * 4000,
    "a." * 4000 + "@b.c",
]


def _luhn(text):
    digits = [int(c) for c in re.sub("[^0-9]", "", text)]
    return 14 <= len(digits) <= 19 and sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits[::-1])) % 10 == 0


def test_personal_data_equals_patterns(spark):
    texts = TEXTS + ODD_TEXTS
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", _luhn),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    for doc_id, text in enumerate(texts):
        spans = sorted((m.start(), k, m.end()) for k, (_, p, valid) in enumerate(rules) for m in re.finditer(p, text or "") if valid(m[0]))
        listed = ",".join(f"{rules[k][0]}:{a}:{b}" for a, k, b in spans)
        assert found[doc_id].base_sha256 == sha256(listed.encode()).hexdigest(), (text or "")[:80]


def test_numbers_before_a_space_or_full_stop_are_weighed(spark):
    # invented card numbers; the last two have a wrong check digit
    texts = ["Paid with 4111 1111 1111 1111 now", "Order 2024 0117 came"] * 200 + ["Paid with 4111 1111 1111 1112 now", "Paid with 4111 1111 1111 1113. Thanks"]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert [found[k] for k in (0, 1, 400, 401)] == ["card:10:29", "", "other:10:29", "other:10:29"]


def test_variants_of_personal_data_are_added(spark):
    # invented people, numbers and orders
    rng = random.Random(8)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    name = lambda: "".join(rng.choice("abcdefghij") for _ in range(7))
    known = [rng.choice([f"Write to {name()}@{name()}.org soon", f"My phone is +49 {number(3)} {number(7)} there", f"Order {number(4)} {number(4)} came"]) for _ in range(2400)]
    varied = [f"Write to {name()} [at] {name()}.org soon" for _ in range(50)] + [f"My phone is (49) {number(3)} {number(7)} there" for _ in range(50)]
    ordinary = [f"Order {number(4)} {number(4)} came" for _ in range(100)]
    found = {r.doc_id: r.n_other for r in personal_data.find_personal_data(documents(spark, known + varied + ordinary)).collect()}
    right, wrong = (sum(found[k] > 0 for k in range(at, at + 100)) for at in (2400, 2500))
    assert right >= 95 and wrong <= 2


def test_every_document_is_learned_from(spark):
    # invented people and orders among very many documents without any numbers
    texts = [f"Write to ann{k}@example.org soon" if k % 3 else f"Order {k + 1000} 0117 came" for k in range(300)]
    few = documents(spark, texts).select("doc_id", "text")
    many = few.unionByName(spark.range(1000, 61_000).selectExpr("id as doc_id", "'nothing' as text"))
    rounded = lambda learned: re.sub(r"-?[0-9]+\.[0-9]+", lambda m: f"{float(m[0]):.6f}", repr(learned))
    learned = personal_data.learn_trees(many)
    assert learned is not None and rounded(learned) == rounded(personal_data.learn_trees(few))


def test_secrets(spark):
    part = lambda x: base64.urlsafe_b64encode(x).decode().rstrip("=")
    token = f'{part(json.dumps({"alg": "HS256"}).encode())}.{part(b"claims of a test")}.{part(b"signature")}'
    key = base64.b64encode(b"\x30\x82\x01\x0a\x02\x82\x01\x01" + b"\x00" * 257 + b"\x02\x03\x01\x00\x01").decode()
    texts = ["Password : 'abcdef' ſecret=abcdefgh token=abc", "AKIA" + "A" * 16 + " AKIA12", "ab" * 12 + " " + "ab" * 11, f"see {token}", f"see {key}", f"see {key[:-20]}"] + ODD_TEXTS
    found = {r.doc_id: r for r in secret_scan.find_secrets(documents(spark, texts)).collect()}
    assert [found[k].spans for k in range(3)] == ["assign:0:18", "access:0:20", "hex:0:24"]
    assert [(found[k].n_token, found[k].n_key) for k in (3, 4, 5)] == [(1, 0), (0, 1), (0, 0)]
    assert found[3].base_sha256 == sha256(b"").hexdigest() and len(found) == len(texts)
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(documents(spark, texts)).collect()}
    assert masked[0] == "[secret]' ſecret=abcdefgh token=abc" and masked[6] is None


def test_keys_without_armour_are_masked():
    # made-up keys: the fields of real formats around bytes that are no secret
    part = lambda tag, body: bytes([tag]) + (bytes([len(body)]) if len(body) < 128 else b"\x81" + bytes([len(body)]) if len(body) < 256 else b"\x82" + len(body).to_bytes(2, "big")) + body
    field = lambda body: len(body).to_bytes(4, "big") + body
    fill = bytes(range(1, 251))
    number = part(2, b"\0")
    ed25519 = part(0x30, number + part(0x30, part(6, b"\x2b\x65\x70")) + part(4, part(4, fill[:32])))
    secp256k1 = part(0x30, part(2, b"\1") + part(4, fill[:32]) + part(0xA0, part(6, b"\x2b\x81\x04\x00\x0a")) + part(0xA1, part(3, fill[:66])))
    p521 = part(0x30, part(2, b"\1") + part(4, fill[:66]) + part(0xA0, part(6, b"\x2b\x81\x04\x00\x23")) + part(0xA1, part(3, fill[:134])))
    openssh = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + (1).to_bytes(4, "big") + field(fill[:51]) + field(fill[:136])
    encoded = [base64.b64encode(k).decode() for k in (ed25519, secp256k1, p521, openssh)]
    assert [e[:4] for e in encoded] == ["MC4C", "MHQC", "MIHc", "b3Bl"]
    wrapped = ["\n".join(e[k : k + width] for k in range(0, len(e), width)) for e in encoded for width in (16, 40, 64)]
    for key in [*encoded, *wrapped, ed25519.hex().upper(), ed25519.hex()]:
        assert secret_scan._masked(f"the key {key}\nThanks", "[secret]") == "the key [secret]\nThanks"
    assert not secret_scan.structure_spans(f"{encoded[0][:-4]} {encoded[1][:60]} " + "M" * 200 + " MC4C" * 50)


def test_ssh_data_needs_sound_fields():
    # made-up bytes in the form of a public key
    field = lambda body: len(body).to_bytes(4, "big") + body
    sound = field(b"ssh-ed25519") + field(bytes(range(32)))
    assert secret_scan.is_key(sound)
    assert not secret_scan.is_key(sound[:-1]) and not secret_scan.is_key(field(b"ssh-ed25519"))
