"""The extraction jobs of seven more registries and the search hits on short responses made up for these tests."""

from __future__ import annotations

import json

from charterbase.operators.hits import ms_search_hits
from charterbase.operators.records import link_search_hits
from charterbase.plans import al, ca, de, fl, mo, oh, pa
from tests.conftest import make_captures
from tests.test_registry_pages import pages, rows


def al_page(*cells):
    """An AL page of two-column rows; a row's second cell is its value."""
    body = "".join(f"<tr>{''.join(f'<td{kind}>{text}</td>' for kind, text in row)}</tr>" for row in cells)
    return f'<table><thead><tr><td class="aiSosDetailHead" colspan="2"> Acme,  LLC </td></tr></thead>{body}</table>'


def labelled(label, value):
    return ("", label), ("", value)


def test_al_general_takes_the_first_row_with_exactly_the_label(spark):
    page = al_page(labelled("status", "not this"), labelled(" Status ", " Ex  ists "), labelled("Status", "later"),
                   (("", "Merged Date"),), labelled("Capital Paid In", "$1"))
    found = al.al_general(pages(spark, "al", page, "<table><tr><td>Status</td><td>no head</td></tr></table>")).collect()
    assert len(found) == 1
    row = found[0].asDict()
    filled = {k: v for k, v in row.items() if v != ""}
    assert filled == {"capture_id": 1, "entity_key": "1", "entity_name": "Acme,  LLC", "status": "Ex  ists", "capital_paid_in": "$1"}
    assert len(row) == 20 and row["merged_date"] == ""


def test_al_parties_pair_names_with_addresses(spark):
    page = al_page(
        labelled("Member Name", "Jo \n Roe"), labelled("Member Street Address", "1&nbsp; Main St"),
        labelled("Member Mailing Address", ""), labelled("Member Name", "Al Poe"),
        labelled("Member Street Address", "2 Elm St"), labelled("Member Mailing Address", "Box 2"),
        labelled("Member Mailing Address", "one too many"))
    short = al_page(labelled("Director Name", "Jo Roe"), labelled("Director Street Address", "1 Main St"))
    found = sorted(rows(al.al_parties(pages(spark, "al", page, short))), key=str)
    assert found == sorted([
        ("Member", 0, "Jo Roe", "1 Main St", "", False), ("Member", 1, "Al Poe", "2 Elm St", "Box 2", False),
        ("Organizer", 0, "", "", "", False), ("Director", 0, "", "", "", False), ("Incorporator", 0, "", "", "", False),
        (None, 0, None, None, None, True)], key=str)


def test_al_transactions_and_documents(spark):
    text = ' class="aiSosDetailDesc"'
    page = al_page(
        labelled("Transaction Date", "1/2/2020"), ((text, "Name  Changed"), ("", " Old\tName ")),
        labelled("Transaction Date", "dropped"), labelled("Other", "x"),
        labelled("Transaction Date", "3/4/2021"), ((text, "Merged"),),
        labelled("Document Date / Type / Pages", "1/2/2020 &nbsp; Articles 3 pgs."), labelled("Document Date / Type / Pages", "b"))
    captures = pages(spark, "al", page, al_page())
    assert rows(al.al_transactions(captures), "pos") == [(0, "1/2/2020", "Name Changed", "Old Name"), (1, "3/4/2021", "Merged", "")]
    assert rows(al.al_documents(captures), "pos") == [(0, "1/2/2020 Articles 3 pgs."), (1, "b"), (0, "")]


def test_ca_drawers_keep_the_lines_of_addresses(spark):
    def drawer(*details):
        inner = "".join(f"<DRAWER_DETAIL>{d}</DRAWER_DETAIL>" for d in details)
        return f"<DRAWER><DRAWER_DETAIL_LIST>{inner}</DRAWER_DETAIL_LIST></DRAWER>"

    page = drawer("<LABEL> Principal Address </LABEL><VALUE> 1 Main St\nFresno  CA </VALUE>",
                  "<LABEL>Status</LABEL><VALUE> Active \n now </VALUE>", "<LABEL>Status</LABEL>",
                  "<LABEL>agent</LABEL><VALUE>a\nb</VALUE>")
    found = rows(ca.ca_details(pages(spark, "ca", page, "<DRAWER><DRAWER_DETAIL_LIST>", "no xml")), "pos")
    assert found == [(0, "Principal Address", "1 Main St\nFresno  CA"), (1, "Status", "Active now"), (2, "Status", ""),
                     (3, "agent", "a b")]


def test_de_fields_by_span(spark):
    prefix = "ctl00_ContentPlaceHolder1_lbl"
    page = (f'<form><span id="{prefix}FileNumber"> 77 </span><span id="{prefix}EntityName">Acme  <b>LLC</b>\n</span>'
            f'<span id="{prefix}AgentPhone">555</span><span id="other">x</span></form>')
    asks = f'<form><input name="ctl_Captcha"><span id="{prefix}FileNumber">78</span></form>'
    found = [r.asDict() for r in de.de_details(pages(spark, "de", page, asks, "<p>bare</p>")).orderBy("capture_id").collect()]
    assert [{k: v for k, v in r.items() if v != ""} for r in found] == [
        {"capture_id": 1, "file_number": "77", "entity_name": "Acme  LLC", "agent_phone": "555"}, {"capture_id": 3}]
    assert len(found[0]) == 16


def test_de_hits_keep_their_postback_handle(spark):
    page = """<table id="tblResults"><tr><th>File Number</th><th>Entity Name</th></tr>
      <tr><td> 77 </td><td><a href="javascript:__doPostBack('ctl00$r$1','')"> Acme </a></td></tr>
      <tr><td>78</td><td>No link</td></tr><tr><td>79</td><td><a href="/plain">Plain</a></td></tr></table>"""
    found = de.de_search_hits(pages(spark, "de", page, "<table><tr><td>none</td></tr></table>", step="search"))
    assert rows(found, "pos") == [("1", 0, "77", "Acme", "ctl00$r$1"), ("1", 1, "78", "No link", None), ("1", 2, "79", "Plain", None)]


FL_PAGE = """<div class="searchResultDetail">
  <div class="detailSection corporationName"><p> Florida Limited Liability Company </p><p> ACME, LLC </p></div>
  <div class="detailSection filingInformation"><span>Filing Information</span><span><div>
    <label>Document Number</label><span> L1 </span><label>Status</label><span></span><label>Other</label><span>x</span></div></span></div>
  <div class="detailSection"><span>Principal Address</span><span><div>9 Not Read</div></span></div>
  <div class="detailSection"><span>Mailing Address</span><span><div> 1 Main St <br> <br>Miami, FL</div></span><span>Changed: 1/1/2020</span></div>
  <div class="detailSection"><span>Registered Agent Name &amp; Address</span><span> Roe, Jo </span><span><div>2 Elm St<br>Tampa</div></span></div>
  <div class="detailSection"><span>Officer/Director Detail</span><span><b>Name &amp; Address</b></span>
    <span>Title&nbsp;P </span> ROE, JO <span><div>3 Oak St<br>Ocala</div></span><span>Title&nbsp;VP</span><span><div></div></span></div>
  <div class="detailSection"><span>Authorized Person(s) Detail</span><span>Title&nbsp;MGR</span> POE, AL <span>none</span></div>
  <div class="detailSection"><span>Annual Reports</span><table>
    <tr><td class="AnnualReportHeader"> Report Year </td><td class="AnnualReportHeader">Filed Date</td></tr>
    <tr><td>2020</td><td> 1/2/2020 </td><td>extra</td></tr><tr><td>2021</td></tr></table></div></div>"""


def test_fl_sections(spark):
    captures = pages(spark, "fl", FL_PAGE, '<div class="searchResultDetail"><div class="detailSection corporationName">florida Trust</div></div>')
    assert rows(fl.fl_filing_info(captures)) == [
        ("ACME, LLC", "Limited liability company", "L1", None, None, None, "", None, None, None),
        ("florida Trust", "Trust", *[None] * 8)]
    assert rows(fl.split_type_and_name(captures)) == [("Limited liability company", "ACME, LLC"), ("Trust", "florida Trust")]
    assert rows(fl.fl_addresses(captures)) == [("1 Main St, Miami, FL", "Roe, Jo 2 Elm St, Tampa"), (None, None)]
    assert rows(fl.fl_officers(captures), "section", "pos") == [
        ("authorized_persons", 0, "MGR", "POE, AL", None), ("officers", 0, "P", "ROE, JO", "3 Oak St, Ocala"),
        ("officers", 1, "VP", None, None)]
    assert rows(fl.fl_annual_reports(captures), "pos") == [
        (0, {"Report Year": "2020", "Filed Date": "1/2/2020"}), (1, {"Report Year": "2021"})]


def test_mo_bulk_values_go_by_position(spark):
    values = "".join(f'<span class="swLabelDetailsBlack"> {v} </span>' for v in ("Acme  LLC", "LLC", "LC1", "Domestic"))
    grid = "<table class='rgMasterTable'><tr><th> Type </th><th>Date</th></tr>{}</table>"
    page = (f'<div class="row">{values}<span class="swLabelWrap"> 1 Main St </span><span class="swLabelWrap">2</span>'
            + grid.format("<tr><td>Articles</td><td> 1/2/2020 </td></tr><tr><td>short</td></tr><tr><td>Report</td><td></td></tr>")
            + grid.format("") + grid.format("<tr><td>Agent</td><td>x</td></tr>") + grid.format("<tr><td>no</td><td>no</td></tr>") + "</div>")
    challenge = '<div class="zone-name-title"><h1>site</h1></div><div class="row"><span class="swLabelDetailsBlack">x</span></div>'
    captures = pages(spark, "mo_bulk", page, challenge, "<p>URL Not Found</p>", "<span>not yet rendered</span>")
    assert rows(mo.mo_bulk_general(captures)) == [("1", "Acme  LLC", "1 Main St", "LLC", "LC1", "Domestic", *[""] * 5)]
    assert rows(mo.mo_bulk_tables(captures), "table_name", "pos") == [
        ("contacts", 0, {"Type": "Agent", "Date": "x"}), ("filings", 0, {"Type": "Articles", "Date": "1/2/2020"}),
        ("filings", 1, {"Type": "Report", "Date": ""})]


def test_mo_lookup_values_stand_in_the_next_box(spark):
    def field(label, value):
        return f"<div><span>{label}</span></div><div> {value} </div>"

    page = ('<span>Status</span><div id="ctl_pvBEGeneral">' + field("Name(s)", "Acme \n LLC") + field("Type", "LLC")
            + field("status", "case differs") + field("Registered Agent", "Roe,&nbsp; Jo") + "</div>")
    found = mo.mo_lookup_details(pages(spark, "mo_lookup", page)).collect()
    assert [{k: v for k, v in r.asDict().items() if v is not None} for r in found] == [
        {"capture_id": 1, "name": "Acme LLC", "type": "LLC", "registered_agent": "Roe, Jo"}]


def test_mo_lookup_addresses_drop_the_first_column(spark):
    page = """<table id="x_BEAddressGrid_y"><tr><th></th><th>Type</th></tr>
      <tr><td>1</td><td> Office </td><td>1  Main St</td><td>2020</td><td></td></tr><tr><td>alone</td></tr>
      <tr><td>2</td><td>Mail</td></tr></table>"""
    assert rows(mo.mo_lookup_addresses(pages(spark, "mo_lookup", page, "<p>none</p>", step="addresses")), "pos") == [
        (0, "Office", "1 Main St", "2020", ""), (1, "Mail", None, None, None)]


def test_oh_panels(spark):
    def page(name, panels=5):
        data = [{}, "unread", {"listing": [{"tran_code_desc": "ARTICLES", "effect_date": "1/2/2020", "processing_id": 7},
                                           {"effect_date": None}]}, None,
                {"firstpanel": [{"business_name": name, "charter_num": "12", "status": "Act\rive", "expiry_date": None}]}]
        return json.dumps({"data": data[-panels:]})

    bodies = [page("ACME"), page("ACME"), page(""), page("ACME", 4), '{"data": [', ""]
    captures = [{"capture_id": i, "profile": "oh", "step": "detail", "entity_key": "12", "url": "https://site.test/api/12?x=1",
                 "body": body} for i, body in enumerate(bodies)]
    captures = make_captures(spark, captures[:1] + captures)  # the first one logged twice
    entity = ("ACME", "12", None, None, "Active", None, "https://site.test/businessDetails/12")
    assert rows(oh.oh_entity(captures)) == [entity] * 2
    assert rows(oh.oh_filings(captures), "pos") == [(0, "ARTICLES", "1/2/2020", "7"), (1, None, None, None)] * 2


def test_pa_details_and_officers(spark):
    def page(*entries):
        return json.dumps({"DRAWER_DETAIL_LIST": [{"LABEL": k, "VALUE": v} for k, v in entries]})

    full = page(("Status", " Act\r\nive  now "), ("Status", "later"), ("status", "x"), ("tate Of Inc", "PA"), ("Citizenship", None),
                ("Interested Individuals", "Roe"), ("Officers", "President\r\nJo Roe\r\n1 Main St\r\nErie\r\n \r\n\r\nClerk\n\n  \n"))
    captures = pages(spark, "pa", full, page(("Filing Type", "LLC")), page(), "[")
    assert [{k: v for k, v in r.asDict().items() if v != ""} for r in pa.pa_details(captures).orderBy("capture_id").collect()] == [
        {"capture_id": 1, "entity_key": "1", "status": "Act ive now", "state_of_inc": "PA", "owner": "Roe"},
        {"capture_id": 2, "entity_key": "1", "entity_type": "LLC"}]
    assert rows(pa.pa_officers(captures), "pos") == [
        (0, "President", "Jo Roe", "1 Main St Erie"), (1, "Clerk", None, None), (0, None, None, None)]


def test_ms_hits_are_read_from_text_within_json(spark):
    bodies = [json.dumps({"d": d}) for d in ('{"Table": [{"FilingId": "f-1"}, {"FilingId": "f-2"}]}', '{"Table": []}', "",
                                             '{"Table": [{"FilingId": ""}]}', '{"Table": [')]
    assert rows(ms_search_hits(pages(spark, "ms", *bodies, "<p>", "", step="search"))) == [("1", "f-1")] + [("1", None)] * 6
