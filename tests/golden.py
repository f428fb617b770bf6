"""Golden input feeds with results that can be verified by hand. All names are fictitious."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

from cardmart.plans.staging import FeedPaths

DAY = date(2026, 1, 15)
RUN_TIME = datetime(2026, 1, 15, 6, 30)

MEMBERS = """\
num_cpf_cnpj;des_nome_associado;dat_associacao;cod_faixa_renda;des_faixa_renda
a1;ana antiga;10/01/2015;9;extinta
 a1 ; ana lima ;05/03/2020;1;baixa
b2;Jo?o Reis;1/2/2018;2; media
b2;joao sem data;31/02/2019;2;media
c3;Cléo Dias;20/07/2021;x;
d4;Davi Luz;30/11/2022;1;BAIXA
"""

BRANCHES = """\
cod_cooperativa,des_nome_cooperativa,cod_agencia,des_nome_agencia
101,coop sul,1,centro
0101,coop sul,1,bairro
101,Coop Sul,2, norte
7,coop vale,1,matriz
"""

# Rows 1, 3, 4 and 5 cover the period boundaries. Row 3 has an invalid payment type, row 4 is outside the calendar
# and row 5 has no city. Rows 6 and 7 tie on branch and average to a half-cent value. Rows 8 and 9 are duplicates
# with a non-numeric amount. Row 10 has a malformed timestamp.
TRANSACTIONS = """\
num_cpf_cnpj;cod_cooperativa;cod_agencia;cod_conta;num_plastico;dat_transacao;vlr_transacao;nom_modalidade;\
nom_cidade_estabelecimento
a1;101;1;10;5001;01/10/2025 00:00:00;1.234,56;Crédito;porto alegre
a1;101;1;10;5001;15/11/2025 12:00:00;10,00;DEBITO; Porto Alegre
a1;101;2;12;5001;31/12/2025 23:59:59;5,44;0;canoas
a1;101;2;11;5001;01/01/2026 00:00:00;99,00;CREDITO;gramado
b2;101;2;20;5002;30/09/2025 23:59:59;50,00;credito;
b2;101;2;20;5002;10/10/2025 08:00:00;20,01;Débito;canoas
b2;7;1;20;5002;11/10/2025 08:00:00;-10,00;DEBITO;canoas
c3;7;1;30;5003;05/12/2025 09:30:00;abc;CREDITO;S?o Paulo
c3;7;1;30;5003;05/12/2025 09:30:00;abc;CREDITO;S?o Paulo
d4;7;1;40;5004;2025-12-06;1,00;DEBITO;canoas
"""


def write_first_delivery(output_dir: Path) -> FeedPaths:
    return _write(output_dir, MEMBERS, BRANCHES, TRANSACTIONS)


def write_later_delivery(
    output_dir: Path, members: str = "", branches: str = "", transactions: str = ""
) -> FeedPaths:
    """Write feed files with the given rows and the same headers as the initial delivery."""
    feeds = zip((MEMBERS, BRANCHES, TRANSACTIONS), (members, branches, transactions))
    return _write(
        output_dir,
        *[f"{initial_csv.splitlines()[0]}\n{rows}" for initial_csv, rows in feeds],
    )


def _write(output_dir: Path, *contents: str) -> FeedPaths:
    output_dir.mkdir(parents=True, exist_ok=True)
    paths = [
        output_dir / f"{name}.csv" for name in ("members", "branches", "transactions")
    ]
    for path, content in zip(paths, contents):
        path.write_text(content, encoding="latin-1")
    return FeedPaths(*map(str, paths))
