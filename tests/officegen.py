"""Write minimal .xlsx and .docx files for reader tests (made-up content)."""

from __future__ import annotations

import zipfile
from xml.sax.saxutils import escape

CT = "http://schemas.openxmlformats.org/package/2006/content-types"
REL = "http://schemas.openxmlformats.org/package/2006/relationships"
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OREL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
W = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell(ref: str, value, shared: list[str]) -> str:
    """value: None (skipped), str, ('shared', str), int/float, bool, ('date', serial), ('f', formula)."""
    if value is None:
        return ""
    if isinstance(value, tuple) and value[0] == "shared":
        shared.append(value[1])
        return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
    if isinstance(value, tuple) and value[0] == "date":
        return f'<c r="{ref}" s="1"><v>{value[1]}</v></c>'
    if isinstance(value, tuple) and value[0] == "f":
        return f'<c r="{ref}"><f>{escape(value[1])}</f><v>0</v></c>'
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'


def write_xlsx(path: str, sheets: dict[str, list[list]], row_numbers: dict | None = None) -> None:
    """sheets maps a sheet name to its rows; row_numbers optionally maps a
    sheet to explicit 1-based row numbers (to leave gaps)."""
    shared: list[str] = []
    sheet_xml = []
    for name, rows in sheets.items():
        numbers = (row_numbers or {}).get(name) or list(range(1, len(rows) + 1))
        body = []
        for r, row in zip(numbers, rows):
            cells = "".join(_cell(f"{_col(i)}{r}", v, shared) for i, v in enumerate(row))
            body.append(f'<row r="{r}">{cells}</row>')
        sheet_xml.append(f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>')
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i + 1}.xml" ContentType="application/'
            'vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            for i in range(len(sheets))
        )
        z.writestr("[Content_Types].xml", f'<Types xmlns="{CT}"><Default Extension="xml" '
                   'ContentType="application/xml"/><Default Extension="rels" ContentType="application/'
                   f'vnd.openxmlformats-package.relationships+xml"/>{overrides}</Types>')
        z.writestr("_rels/.rels", f'<Relationships xmlns="{REL}"><Relationship Id="rId1" Type="{OREL}/'
                   'officeDocument" Target="xl/workbook.xml"/></Relationships>')
        sheets_el = "".join(
            f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets)
        )
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{OREL}"><sheets>{sheets_el}'
                   '</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="{OREL}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets))
        )
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{REL}">{rels}</Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs count="2"><xf numFmtId="0"/>'
                   '<xf numFmtId="14"/></cellXfs></styleSheet>')
        sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        for i, xml in enumerate(sheet_xml):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)


def _para(text: str) -> str:
    return f'<w:p><w:r><w:t xml:space="preserve">{escape(text)}</w:t></w:r></w:p>'


def _tc(cell) -> str:
    """cell: str (newlines become paragraphs), ('span', n, text), ('vcont',), ('nested', text)."""
    if isinstance(cell, tuple) and cell[0] == "span":
        return f'<w:tc><w:tcPr><w:gridSpan w:val="{cell[1]}"/></w:tcPr>{_para(cell[2])}</w:tc>'
    if isinstance(cell, tuple) and cell[0] == "vcont":
        return '<w:tc><w:tcPr><w:vMerge/></w:tcPr><w:p/></w:tc>'
    if isinstance(cell, tuple) and cell[0] == "nested":
        inner = f"<w:tbl><w:tr><w:tc>{_para('nested text')}</w:tc></w:tr></w:tbl>"
        return f"<w:tc>{_para(cell[1])}{inner}</w:tc>"
    if isinstance(cell, tuple) and cell[0] == "vstart":
        return f'<w:tc><w:tcPr><w:vMerge w:val="restart"/></w:tcPr>{_para(cell[1])}</w:tc>'
    paras = "".join(_para(p) for p in str(cell).split("\n"))
    return f"<w:tc>{paras}</w:tc>"


def write_docx(path: str, tables: list[list[list]], body_text: str = "Informe") -> None:
    parts = [_para(body_text)]
    for table in tables:
        rows = "".join("<w:tr>" + "".join(_tc(c) for c in row) + "</w:tr>" for row in table)
        parts.append(f"<w:tbl>{rows}</w:tbl>")
        parts.append(_para("texto entre tablas"))
    doc = f'<w:document xmlns:w="{W}"><w:body>{"".join(parts)}</w:body></w:document>'
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", f'<Types xmlns="{CT}"><Default Extension="xml" '
                   'ContentType="application/xml"/></Types>')
        z.writestr("word/document.xml", doc)
