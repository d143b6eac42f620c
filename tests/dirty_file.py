"""A small raw CSV file and its expected silver panel."""

# Synthetic data with padded headers, variant spellings of one name, invalid amounts and null keys.
DIRTY_CSV = """\
 Ano ,Nome do Município,"Valor adicionado bruto da Agropecuária,",UF
2010," são luís ",100,MA
2010,SÃO LUÍS,50,MA
2010,São Luís,-30,MA
2011,São Luís,300,MA
2013,São Luís,150,MA
2010,Óleo,0,SP
2011,Óleo,300,SP
2012,Óleo,abc,SP
2012,Óleo,,SP
2011,Balsas,10,MA
x,Unaí,5,MG
2011,,7,MG
"""
EXPECTED_SILVER = [
    ("SÃO LUÍS", 2010, 150.0),
    ("SÃO LUÍS", 2011, 300.0),
    ("SÃO LUÍS", 2013, 150.0),
    ("ÓLEO", 2010, 0.0),
    ("ÓLEO", 2011, 300.0),
    ("BALSAS", 2011, 10.0),
    ("UNAÍ", None, 5.0),
    (None, 2011, 7.0),
]
