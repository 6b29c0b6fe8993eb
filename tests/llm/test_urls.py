"""URL rules against a plain loop, reputations on planted hosts. All urls and outcomes are made up."""

import itertools

from millrace.llm import urls
from millrace.llm.urls import judge_urls, page_url_verdicts, public_suffixes, with_levels

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "a.net", "")]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = "".join(itertools.takewhile(lambda c: c not in "/?#", rest))
    path = "".join(itertools.takewhile(lambda c: c not in "?#", rest[len(host):]))
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in RULES if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    best = max(fits, key=lambda r: len(r[1] + r[2]), default=None)
    return host, path, best and best[1] + best[2]


def judged(spark, pages, outcomes):
    pages = spark.createDataFrame([(*p, "h", 1) for p in pages], "page_id long, url string, host string, bad int")
    return urls.judge_urls(pages, spark.createDataFrame(RULES, "verdict string, host string, path string"),
                           spark.createDataFrame(outcomes, "url string, bad boolean")).collect()


def test_rules(spark):
    hosts = ["WWW.Example.com", "example.com", "xexample.com", "com", "a.net", "b.a.net", "ba.net", "É.net", "", "a.com:80"]
    ends = ["", "/", "/en", "/en/", "/en/x?y=/es/#z", "/es/", "?/en/", "#://b/en/", "/EN/\n/x"]
    all_urls = [f"http://{h}{e}" for h in hosts for e in ends] + [None, "", "www.example.com/en/", "://com/", "a://b://c/d"]
    got = judged(spark, list(enumerate(all_urls)) + [(0, all_urls[0])], [])
    assert sorted((r.page_id, r.host, r.path, r.rule) for r in got if r.page_id) == sorted(
        (i, *plain(u)) for i, u in enumerate(all_urls) if i)
    verdicts = {r[1] + r[2]: r[0] for r in RULES}
    assert all(r.verdict == verdicts.get(r.rule, "allow") for r in got) and len(got) == len(all_urls) + 1


def test_reputation_is_shrunk(spark):
    """Many bad pages block a host, one does not; a new host follows its domain."""
    outcomes = [(f"http://h{i}.good.org/{k}", k == 0) for i in range(20) for k in range(20)]
    outcomes += [(f"http://h{i}.bad.org/{k}", k > 0) for i in range(20) for k in range(20)]
    outcomes += [("http://once.good.org/", True), ("http://x.org", None), (None, True)]
    pages = ["http://h1.good.org/", "http://h1.bad.org/", "http://once.good.org/a", "http://new.bad.org", "http://new.good.org",
             "http://elsewhere.info/"]
    got = {r.page_id: r.verdict for r in judged(spark, list(enumerate(pages)), outcomes)}
    assert [got[i] for i in range(6)] == ["allow", "block", "allow", "block", "allow", "allow"]


def test_no_rows(spark):
    assert judged(spark, [], []) == []


def bad_neighbours(spark, new_hosts, neighbours):
    outcomes = [(f"http://{h}/{i}", True) for h in neighbours for i in range(30)]
    outcomes += [(f"http://shop{i}.org/{j}", i % 3 == 0) for i in range(60) for j in range(30)]
    pages = spark.createDataFrame([(i, f"https://{h}/") for i, h in enumerate(new_hosts)], "page_id long, url string")
    return pages, spark.createDataFrame(outcomes, "url string, bad boolean"), spark.createDataFrame([], "verdict string, host string, path string")


def test_new_host_is_not_blocked_by_neighbours_under_its_suffix(spark):
    """One bad shop and one bad address say nothing about others under com.sg or with the same last numbers. Hosts are made up."""
    hosts = ["newshop.com.sg", "10.0.7.8", "www.badshop.com.sg:8080", "newshop.com.sg:80"]
    pages, outcomes, rules = bad_neighbours(spark, hosts, ["badshop.com.sg", "shop.badshop.com.sg", "192.168.7.8"])
    found = {r.host: r.verdict for r in judge_urls(pages, rules, outcomes).collect()}
    assert found == dict(zip(hosts, ["allow", "allow", "block", "allow"]))


def test_public_suffix_list(spark, tmp_path):
    (tmp_path / "list.dat").write_text("// made up\n\ncom\nuk\nco.uk\n*.ck\n!www.ck\nblog.example.com  // private\n")
    hosts = ["a.b.co.uk", "co.uk", "x.y.z.ck", "q.www.ck", "me.blog.example.com", "example.com", "a.unknown", "[::1]:80", "1.2.3.4"]
    found = with_levels(spark.createDataFrame([(h,) for h in hosts], "host string"), public_suffixes(spark, str(tmp_path / "list.dat")))
    assert {r.host: (r.suffix, r.domain) for r in found.collect()} == {
        "a.b.co.uk": ("co.uk", "b.co.uk"), "co.uk": ("co.uk", "co.uk"), "x.y.z.ck": ("z.ck", "y.z.ck"), "q.www.ck": ("ck", "www.ck"),
        "me.blog.example.com": ("blog.example.com", "me.blog.example.com"), "example.com": ("com", "example.com"),
        "a.unknown": ("unknown", "a.unknown"), "[::1]:80": ("", "[::1]"), "1.2.3.4": ("", "1.2.3.4")}


def test_hosts_have_the_labels_of_the_documents_on_their_pages(spark, tmp_path):
    """Urls and labels are made up. Pages 0 to 39 hold the bad documents from 100 on, pages 100 to 139 good ones."""
    ends = ["", ".html", "/", "?page=2&ref=7", "#top"]
    pages = [(i, f"http://bad.org/en/{100 + i}{ends[i % 5]}") for i in range(40)]
    pages += [(100 + i, f"http://good.org/en/{i}{ends[i % 5]}") for i in range(40)] + [(900, "http://none.org/en/"), (901, None)]
    labels = [(i, int(i < 100), 0) for i in range(140)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = page_url_verdicts(spark, str(tmp_path)).collect()
    assert len(found) == len(pages)
    assert {r.verdict for r in found if r.host == "bad.org"} == {"block"}
    assert {r.verdict for r in found if r.host == "good.org"} == {"allow"}
