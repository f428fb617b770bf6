"""English-named constants for the warehouse's Portuguese column names and coded values."""

MEMBER_ID = "num_cpf_cnpj"
MEMBER_NAME = "des_nome_associado"
JOIN_DATE = "dat_associacao"
INCOME_BAND = "cod_faixa_renda"
INCOME_BAND_DESCRIPTION = "des_faixa_renda"

COOPERATIVE = "cod_cooperativa"
COOPERATIVE_NAME = "des_nome_cooperativa"
BRANCH_NUMBER = "cod_agencia"
BRANCH_NAME = "des_nome_agencia"
# Composite key, because a branch number is only unique within its cooperative.
BRANCH_KEY = (COOPERATIVE, BRANCH_NUMBER)

TRANSACTION_ID = "id_transacao"
ACCOUNT = "cod_conta"
CARD = "num_plastico"
TRANSACTION_TIME = "dat_transacao"
AMOUNT = "vlr_transacao"
PAYMENT_MODE = "nom_modalidade"
CITY = "nom_cidade_estabelecimento"
TRANSACTION_VALUE_COLUMNS = (
    MEMBER_ID,
    *BRANCH_KEY,
    ACCOUNT,
    CARD,
    TRANSACTION_TIME,
    AMOUNT,
    PAYMENT_MODE,
    CITY,
)

TRANSACTION_COUNT = "qtd_transacoes"
VOLUME = "volume_total"
LAST_TRANSACTION_TIME = "dat_ultima_transacao"
MONTH = "month_start"
DAY = "dat_completa"
LOAD_TIME = "dat_carga"

BATCH_DATE = "dat_lote"
FIRST_BATCH_DATE = "dat_primeiro_lote"
LAST_BATCH_DATE = "dat_ultimo_lote"
SUBMISSION = "dat_remessa"
SUBMISSION_NO = "num_remessa"
FILE_NAME = "nom_arquivo"
LINE_ID = "id_linha"
REASONS = "reasons"

CREDIT = "CREDITO"
DEBIT = "DEBITO"
PAYMENT_MODES = (CREDIT, DEBIT)
