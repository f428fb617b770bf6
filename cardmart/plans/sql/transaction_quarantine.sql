SELECT dat_lote, raw.* EXCLUDE (dat_lote), reasons FROM assessed_transactions WHERE reasons <> ''
