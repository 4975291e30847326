"""The extraction jobs of five registries on short pages made up for these tests: odd white space, missing and
repeated labels, rows that are too short or too long.
"""

from __future__ import annotations

from charterbase.plans import co, md, ms, nc
from tests.conftest import make_captures


def rows(df, *order):
    """Rows without their capture_id, in page order."""
    return [tuple(r)[1:] for r in df.orderBy("capture_id", *order).collect()]


def pages(spark, profile, *bodies, step="detail"):
    """Captures of these bodies, the first one logged twice."""
    captures = [{"capture_id": i, "profile": profile, "step": step, "body": b} for i, b in enumerate(bodies, 1)]
    return make_captures(spark, captures[:1] + captures)


def test_co_sections_pair_labels_with_the_cell_right_after(spark):
    page = """<table><tr><td class="entity_conf_table_header">Entity <b>Details</b></td></tr>
      <tr><th class="entity_conf_column_header_medium"> Na<i> me </i></th><td> Acme <b> LLC </b></td>
          <th class="entity_conf_column_header_micro">Form</th><td></td></tr>
      <tr><th class="entity_conf_column_header_medium">Lone</th><th class="other">x</th><td>not its value</td></tr>
      <tr><th class="entity_conf_column_header_medium">Name</th><td>Again</td></tr></table>
      <table><tr><td class="entity_conf_table_header">REGISTERED AGENT</td></tr>
      <tr><th class="entity_conf_column_header_medium">Name</th><td>Jo Roe</td></tr></table>
      <table><tr><td class="entity_conf_table_header">Other</td></tr>
      <tr><th class="entity_conf_column_header_medium">Name</th><td>no</td></tr></table>"""
    assert rows(co.co_sections(pages(spark, "co", page, "<p>nothing</p>")), "section", "pos") == [
        ("details", 0, "Name", "Acme LLC"), ("details", 1, "Form", ""), ("details", 2, "Name", "Again"),
        ("registered_agent", 0, "Name", "Jo Roe")]


def test_co_history_keeps_rows_as_wide_as_the_header(spark):
    page = """<div id="box"><table><tr><th>#</th><th>Event</th><th>Document # (click)</th></tr>
      <tr><td>1</td><td> Filed <b> late</b></td><td>77</td></tr><tr><td>2</td><td>short</td></tr>
      <tr><td>3</td><td>Closed</td><td></td></tr></table></div>"""
    narrow = '<div id="box"><table><tr><th>#</th></tr><tr><td>1</td></tr></table></div>'
    assert rows(co.co_history(pages(spark, "co", page, narrow, "<table></table>", step="history")), "pos") == [
        (0, {"Event": "Filedlate", "Document": "77"}), (1, {"Event": "Closed", "Document": ""})]


def test_md_items_and_tables(spark):
    page = """<div class="fp_formItem"><span class="fp_formItemLabel"> Address :</span>
        <span class="fp_formItemData"> 1  Main St<br><br/>Bal\x00timore </span></div>
      <div class="fp_formItem"><span class="fp_formItemLabel">No data</span></div>
      <div class="fp_formItem"><span class="fp_formItemLabel">Status::</span><b class="fp_formItemData"></b></div>
      <table id="tblFilingHistory"><thead><tr><th>Type</th><th>Date</th></tr></thead>
      <tbody><tr><th>Articles</th><td> 1/2/2020 </td></tr><tr><td>ragged</td></tr></tbody></table>"""
    captures = pages(spark, "md", page, "<p>none</p>")
    assert rows(md.md_general(captures), "pos") == [(0, "Address", ["1 Main St", "Baltimore"]), (1, "Status", [])]
    assert rows(md.md_filing_history(captures), "pos") == [(0, {"Type": "Articles", "Date": "1/2/2020"})]


def test_md_property_tables_go_by_position(spark):
    reports = "<table><thead><tr><th>Year</th></tr></thead><tbody><tr><td>2020</td></tr><tr><td>2021</td></tr></tbody></table>"
    values = "<table><thead><tr><th>Value</th></tr></thead><tbody><tr><td>5</td><td>6</td></tr><tr><td>7</td></tr></tbody></table>"
    captures = pages(spark, "md", reports + values, reports, "<p>none</p>", step="property")
    assert rows(md.md_property_tables(captures), "table_name", "pos") == [
        ("annual_reports", 0, {"Year": "2020"}), ("annual_reports", 1, {"Year": "2021"}), ("assessments", 0, {"Value": "7"}),
        ("annual_reports", 0, {"Year": "2020"}), ("annual_reports", 1, {"Year": "2021"})]


WY_PAGE = """<span class="fieldLabel">Name:</span><span class="fieldLabel">Old: Name</span>
  <span class="fieldData"> Acme <b>  LLC</b></span><span class="fieldLabel">Last</span>
  <div class="fhContainer"><span class="fhRef"> Amendment <b> 2 </b></span><div class="fhDate">Date: 01/02/2020 x</div>
    <div class="fhHistory"><span class="resultField">Agent # Changed From:</span><br> Jo <span class="resultField">To:</span> Al
      <span class="resultField">Status Changed From:</span> Open
      <span class="resultField">Agent # Changed From:</span> Al <span class="resultField">To:</span> Cy</div></div>
  <div class="fhContainer"><div class="fhDate">none</div></div>
  <div id="divParties"><li class="rowRegular"><b class="resHist1">( Director )</b>
    <div class="resHist2"><b class="resultField">Organization:</b> Acme  Inc </div>
    <div class="resHist3"><b class="resultField">Address:</b><i>no text right after</i> x</div></li>
    <li class="rowRegular"></li></div>"""


def test_nc_profile_page(spark):
    page = """<section class="usa-section usa-section--singleEntry"><span>LEGAL NAME:</span> Acme
        LLC<br><span>Annual Report Status:</span> Current<br><span>Status:</span> Active<br>
      <span>Registered Agent:</span> <a>Roe,  Jo</a><span>Mailing  address</span><div>1 Main St<br>Cary</div>
      <span>The principal office address</span><div>not this one</div>
      <ul><li><span class="boldSpan"> Vice  President </span><div class="para-small"><a>Al Poe</a></div>
        <div class="para-small"><a>Cy Doe</a></div><div class="para-small">2 Elm St</div></li><li></li></ul></section>"""
    captures = pages(spark, "nc", page, "<section></section>")
    assert rows(nc.nc_general(captures)) == [
        ("Acme LLC", "", "Current", "", "", "", "", "Current", "Roe, Jo"), ("",) * 9]
    assert rows(nc.nc_addresses(captures)) == [("1 Main St Cary", "", "", ""), ("",) * 4]
    assert rows(nc.nc_officials(captures), "pos") == [(0, "Vice President", "Cy Doe", "2 Elm St"), (1, "", None, None)]


def test_ms_print_view(spark):
    page = """<table class="subTable"><tr><td>outside</td></tr></table><div id="printDiv2">
      <div>Name History</div><table class="subTable"><tr><td>Name</td><td></td><td>Type</td></tr>
        <tr><td> Acme  LLC</td><td>x</td><td>Legal</td></tr><tr><td>short</td><td>row</td></tr></table>
      <div>Business Information</div><table><tr><td>not</td><td>this</td></tr></table>
      <table class="subTable"><tr><td>Status:</td><td>Open</td></tr><tr><td>one</td></tr>
        <tr><td>Status:</td><td> Dis<b>solved</b></td></tr></table>
      <div>Registered Agent</div><table class="subTable"><tr><td> Jo <br> Roe</td></tr></table>
      <div>Officers &amp; Directors</div><table class="subTable"><tr><td>h</td><td>h</td><td>h</td></tr>
        <tr><td>Al Poe<br>2 Elm St</td><td></td><td>Director</td></tr></table></div>"""
    captures = pages(spark, "ms", page, "<p>no print view</p>")
    assert rows(ms.ms_name_history(captures), "pos") == [(0, "Acme LLC", "Legal")]
    assert rows(ms.ms_business_info(captures)) == [({"Status": "Dissolved"}, "Jo Roe"), ({}, "")]
    assert rows(ms.ms_officers(captures), "pos") == [(0, "Al Poe 2 Elm St", "Director")]
