"""Canonical sales and weather fields, and the column mappings for each source."""

from __future__ import annotations

FIELDS = (
    "sale_date",
    "store_id",
    "city",
    "customer_id",
    "customer_name",
    "customer_age",
    "customer_gender",
    "product",
    "flavor",
    "units",
    "unit_price",
    "revenue",
    "payment_method",
)

# Maps the legacy point-of-sale (POS) system's headers, in file order, to canonical fields.
HISTORY_LAYOUT = {
    "data_venda": "sale_date",
    "loja_id": "store_id",
    "cidade": "city",
    "cliente_id": "customer_id",
    "nome_cliente": "customer_name",
    "idade_cliente": "customer_age",
    "genero_cliente": "customer_gender",
    "produto": "product",
    "sabor": "flavor",
    "unidades_vendidas": "units",
    "preco_unitario": "unit_price",
    "receita_brl": "revenue",
    "forma_pagamento": "payment_method",
}

# Maps the newer POS system's headers, in file order, to canonical fields.
RECENT_LAYOUT = {
    "id_cliente": "customer_id",
    "nm_cliente": "customer_name",
    "dt_venda": "sale_date",
    "id_loja": "store_id",
    "uf_cidade": "city",
    "categoria_produto": "product",
    "sabor_item": "flavor",
    "qtd_vendida": "units",
    "vl_unitario": "unit_price",
    "vl_total": "revenue",
    "tipo_pagamento": "payment_method",
    "idade": "customer_age",
    "genero": "customer_gender",
}

FEED_LAYOUTS = {"history": HISTORY_LAYOUT, "recent": RECENT_LAYOUT}

READINGS = ("temp_max_c", "temp_min_c", "precip_mm")

# Maps the columns of the weather snapshot and the raw weather table to canonical fields.
WEATHER_LAYOUT = {
    "cidade": "city",
    "data": "day_text",
    "temp_max_c": "temp_max_c",
    "temp_min_c": "temp_min_c",
    "precipitacao_mm": "precip_mm",
}
