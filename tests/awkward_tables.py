"""Generate small raw tables made up mostly of edge-case values and duplicate keys.

All names, tax IDs, emails and malformed responses are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_raw_arrow_table
from vitrine.schemas import LISTING_COLUMNS, MARKETPLACE_COLUMNS, RAW_TABLES

NAMES = [
    "Saia Midi",
    "saia midi",
    " Saia\tLonga ",
    "Saia\xa0Curta",
    "\u2003Blusa",
    "Blusa DUPLICADO",
    "Óculos Sol",
    "ÓCULOS de sol!",
    "",
    " ",
    "😀 Bolsa",
    "\uffeeCinto",
    "Blusa Básica Azul 2",
    "NA",
]
SKUS = [
    "",
    "A",
    "B",
    "a",
    "A-M",
    "A-m",
    "A--M",
    "A-Azul-M",
    "A-Azul-Claro-GG",
    "A-P-Azul-G",
    "A-Azul",
    "A-Azul-48",
    "B-38",
    "B-Preto-36",
    "B- P",
    "M-Azul",
    "-P",
    "-",
    "C-G",
    "C-G\n",
    "B-Duplicado-P",
    "PRODUTO-rascunho-1",
]
MONEY_CELLS = [
    "R$ 1.234,56",
    "R$59,9",
    "-R$5,00",
    "-R$ 5,00",
    "12.50",
    "R$\xa010,005",
    " R$ 7 ",
    ",5",
    "5,",
    ",",
    "+3",
    "0",
    "1,2,3",
    "1e3",
    "R$ 10 - R$ 20",
    "sob consulta",
    "",
    "NaN",
    "N/A",
    "R$",
    "9" * 17,
    "٣",
    "4\n",
    "R$ 80,00",
]
JSON_NUMBERS = [
    "12.345",
    12.345,
    7,
    "7",
    -0.005,
    "1e2",
    "a calcular",
    "",
    None,
    "9" * 17,
    [1],
    {"a": 1},
]
JSON_TIMES = [
    "2024-01-31T23:30:00-03:00",
    "2024-01-31T23:30:00.123456",
    "2023-12-01T00:00:00Z",
    "2024-02-30T10:00:00",
    "ontem",
    "",
    None,
    2024,
]
BROKEN_BODIES = [
    None,
    "",
    "<html></html>",
    "{}",
    "[]",
    "null",
    "7",
    '"text"',
    '{"numero": 1} x',
    "{}{}",
    "{'numero': 1}",
]
PRODUCT_URIS = [
    f"/api/v1/produto/{n}" for n in (1, 2, 3, 4, "5/", "007", "x/produto/6", "9" * 20)
] + ["/PRODUTO/1", ""]
CPFS = [
    "00000000001",
    "000.000.000-01",
    "00000000002",
    "11111111111",
    "123",
    "",
    "00000000003",
]
EMAILS = [
    "a@mail.example",
    " A@Mail.Example ",
    "b@mail.example",
    "c@mail.example",
    "no-at-sign",
    "",
]


class EdgeCaseTableGenerator:
    """Seeded test data generator. Each method named after a raw table generates one record for that table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, output_dir: Path, rows: int) -> str:
        for name in RAW_TABLES:
            row_count = rows * 8 if name == "order_facts" else rows
            table = make_raw_arrow_table(
                name, [getattr(self, name)() for _ in range(row_count)]
            )
            shuffled = (
                table.take(self.random.sample(range(row_count), row_count))
                if row_count
                else table
            )
            pq.write_table(shuffled, output_dir / f"{name}.parquet")
        return str(output_dir)

    def pick(self, values, null_rate: float = 0.15):
        return None if self.random.random() < null_rate else self.random.choice(values)

    def several(self, factory, max_items: int = 3):
        return self.pick(
            [[self.pick([factory()]) for _ in range(self.random.randint(0, max_items))]]
        )

    def money(self):
        return self.pick(
            [
                Decimal(text)
                for text in ("0", "10.01", "10.02", "59.90", "-3.50", "1200")
            ]
        )

    def units(self):
        return self.pick(
            [Decimal(text) for text in ("0", "1", "1", "2", "-1", "0.3333")]
        )

    def moment(self) -> datetime:
        offset = timedelta(days=self.random.choice([0, 1, 7, 30, 31, 200, 366, 400]))
        return (
            datetime(2022, 12, 31, 23, 59, 59)
            + offset
            + timedelta(microseconds=self.random.choice([0, 999999]))
        )

    def json_id(self):
        number = self.random.randrange(60)
        return self.random.choice(
            [number] * 6
            + [str(number), f"{number} ", number + 0.0, "s/n", None, 2**63, True]
        )

    def partial(self, record: dict) -> dict:
        return {
            name: value for name, value in record.items() if self.random.random() > 0.1
        }

    def response(self, payload) -> dict:
        text = json.dumps(payload, ensure_ascii=self.random.random() < 0.5)
        body = self.random.choice(
            [text] * 6 + [f" \n{text}\n", text[:-1], self.random.choice(BROKEN_BODIES)]
        )
        return {
            "fetched_at": self.moment(),
            "http_status": self.pick([200] * 9 + [500], 0.05),
            "body": body,
        }

    def api_pages(self) -> dict:
        def make_record():
            fields = {
                "numero": self.json_id(),
                "id": self.json_id(),
                "resource_uri": self.pick(["/api/v1/pedido/1", " ", ""]),
                "produto": self.pick(PRODUCT_URIS + ["/api/v1/produto/new"]),
                "cheio": self.pick(JSON_NUMBERS + ["59.90"] * 6),
                "promocional": self.pick(JSON_NUMBERS, 0.6),
                "nome": self.pick(NAMES),
                "cpf": self.pick([*CPFS, 123]),
                "data_nascimento": self.pick(["1990-01-24", "1990-02-30", "x"]),
                "data_criacao": self.pick(JSON_TIMES),
            }
            return self.random.choice([self.partial(fields)] * 8 + [7, "text", [1]])

        records = self.several(make_record, self.random.choice([3, 22]))
        other_records = self.several(make_record)
        envelopes = [
            records,
            {"objects": records},
            {"objects": records, "results": other_records},
            {"objects": {"numero": 1}, "results": records},
            {"objects": [], "results": "none"},
        ]
        return {
            "endpoint": self.random.choice(
                ["pedido", "pedido", "cliente", "produto_preco", "Pedido"]
            ),
            "page_offset": 20 * self.random.randrange(8),
            **self.response(self.random.choice(envelopes)),
        }

    def extract_pages(self) -> dict:
        factories = {
            "pedido_bloco": self.order_docs,
            "cliente": self.shop_customers,
            "produto": self.shop_products,
            "produto_preco": self.shop_prices,
            "pedido": self.order_docs,
        }
        endpoint = self.random.choice(list(factories))
        records = [
            self.random.choice([factories[endpoint]()] * 8 + [None, 7, [{}]])
            for _ in range(12)
        ]
        records = json.loads(
            json.dumps(records[: self.random.randrange(13)], default=str)
        )
        return {
            "endpoint": endpoint,
            "page_offset": 20 * self.random.choice([0, 1, 2, 5, 9, 2**40]),
            **self.response(
                self.random.choice(
                    [records, {"objects": records}, {"results": records}]
                )
            ),
        }

    def order_retries(self) -> dict:
        def make_item():
            prices = {
                name: self.pick(JSON_NUMBERS) for name in ("preco_venda", "quantidade")
            }
            return self.partial(
                {"nome": self.pick(NAMES), "produto": self.pick(PRODUCT_URIS), **prices}
            )

        order = {
            "numero": self.json_id(),
            "data_criacao": self.pick(JSON_TIMES),
            **{
                f"valor_{part}": self.pick(JSON_NUMBERS)
                for part in ("envio", "subtotal", "total")
            },
            "cliente": self.pick(
                [{"id": self.json_id()}] * 4 + ["/api/v1/cliente/7", []]
            ),
            "itens": self.pick([self.several(make_item)] * 4 + [{}, "none", [1, "x"]]),
            "pagamentos": self.several(
                lambda: {"forma_pagamento": self.pick([{"nome": "Pix"}, "Pix"])}
            ),
            "endereco_entrega": self.pick(
                [{"cpf": self.pick(CPFS), "cep": "01000000", "cidade": "São Paulo"}]
            ),
            "unknown": {"numero": 1},
        }
        retry = {
            "retry_round": self.random.randrange(7),
            "resource_uri": "/api/v1/pedido/1",
        }
        return {
            **retry,
            **self.response(self.random.choice([self.partial(order)] * 9 + [[order]])),
        }

    def order_docs(self) -> dict:
        def make_item():
            prices = {
                f"preco_{kind}": self.money()
                for kind in ("cheio", "promocional", "subtotal", "venda")
            }
            uris = {
                name: self.pick(PRODUCT_URIS) for name in ("produto", "produto_pai")
            }
            return {
                "nome": self.pick(NAMES),
                "quantidade": self.units(),
                **prices,
                **uris,
            }

        address = {
            "cpf": self.pick(CPFS),
            "cep": self.pick(["01000000", ""]),
            "estado": self.pick(["SP", "sp", "RJ"]),
        }
        customer = {
            "id": self.pick(range(12)),
            "resource_uri": self.pick(["/c/7/", "//c//8//", "9", "/", " /c/ "]),
        }
        return {
            "fetched_at": self.moment(),
            "numero": self.pick(range(30)),
            "data_criacao": self.pick([self.moment()]),
            **{
                f"valor_{part}": self.money()
                for part in ("desconto", "envio", "subtotal", "total")
            },
            "cliente": self.pick([customer]),
            "situacao": self.pick([{"nome": self.pick(["Entregue", "Cancelado"])}]),
            "itens": self.several(make_item),
            "pagamentos": self.several(
                lambda: {
                    "forma_pagamento": self.pick([{"nome": self.pick(["Pix", ""])}])
                }
            ),
            "envios": self.several(
                lambda: {"id": self.pick(range(3)), "valor": self.money()}
            ),
            "endereco_entrega": self.pick([address, address, {}, {"id": 1}]),
        }

    def shop_customers(self) -> dict:
        return {
            "id": self.pick(range(-2, 40)),
            "nome": self.pick(NAMES[:2]),
            "cpf": self.pick(CPFS, 0.5),
            "email": self.pick(EMAILS, 0.7),
            "data_nascimento": self.pick([date(1990, 1, 24), date(1900, 1, 1)], 0.7),
            "data_criacao": self.pick([self.moment()], 0.8),
        }

    def shop_products(self) -> dict:
        return {
            "id": self.pick(range(10)),
            "nome": self.pick(NAMES, 0.5),
            "tipo": self.pick(["normal", "Normal", "grade", "variacao"]),
            "sku": self.pick(SKUS),
            "removido": self.pick([True, False, False]),
            "resource_uri": self.pick([f"/api/v1/produto/{n}" for n in range(90)]),
        }

    def shop_prices(self) -> dict:
        uri = self.pick([f"/api/v1/produto/{n}" for n in range(50)])
        return {
            "produto": uri,
            "cheio": self.pick([self.money()], 0.4),
            "promocional": self.pick([self.money()], 0.7),
        }

    def order_facts(self) -> dict:
        return {
            "id_pedido": self.pick(range(150)),
            "data_pedido": self.pick([self.moment()]),
            "id_cliente": self.pick(range(70)),
            "id_produto": self.pick(range(2, 20)),
            "nome_produto": self.pick(NAMES),
            "preco_produto": self.money(),
            "qtd_produto": self.units(),
            **{
                f"valor_{part}_pedido": self.money()
                for part in ("envio", "subtotal", "total")
            },
            "situacao_pedido": self.pick(["Entregue", "entregue"]),
            "forma_pagamento": self.pick(["Pix", "Boleto", ""]),
            "inserted_at": self.moment(),
        }

    def competitor_listings(self) -> dict:
        return {
            "listing_code": self.pick(["c1", "c2", "C1", "007", "NULL"]),
            "title": self.pick(
                [
                    f"{name}{suffix}"
                    for name in NAMES
                    for suffix in ("", " nova", ", midi 2")
                ]
            ),
            "color": self.pick(["Azul", "n/a", " "]),
            "price_brl": self.pick(MONEY_CELLS),
            "details": self.pick(['a, "b"\r\nc\\', '""', "#N/A N/A", "\n\n"]),
        }

    def marketplace_lines(self) -> dict:
        return {
            "id_pedido": self.pick([*"abcdefghA", "NA"]),
            "id_cliente": self.pick(["c1", "c2", "None"]),
            "id_produto": self.pick(["p1", "nan"], 0.4),
            "ano": self.pick(["2023", "2023", "2024", "24", "2023 ", "0000", "NA"]),
            "mes": self.pick(
                ["janeiro", "Fevereiro", "MARÇO", "marco", "jan", "abril ", "3"]
            ),
            "dia": self.pick(["1", "05", "29", "30", "0", "001", "1\n"]),
            "estado_cliente": self.pick(["SP", "sp", ""]),
            "cidade_cliente": self.pick(["Santos", "Natal", "<NA>"], 0.4),
            "situacao_pedido": self.pick(
                ["delivered", "DELIVERED", "delivered", "delivered ", "canceled"]
            ),
            "soma_de_preco_real": self.pick(MONEY_CELLS),
            "soma_de_preco_frete_real": self.pick(MONEY_CELLS),
        }

    def competitor_files(self) -> dict:
        feed = self.random.choice(
            ["listings", "listings", "marketplace", "marketplace", "other"]
        )
        is_listing = feed == "listings"
        factory = self.competitor_listings if is_listing else self.marketplace_lines
        expected_columns = LISTING_COLUMNS if is_listing else MARKETPLACE_COLUMNS
        columns = [name for name in expected_columns if self.random.random() > 0.02]
        columns += self.random.sample(
            ["", "%", "Mês", "Nota, média", "A - B", "file_id"],
            self.random.randrange(3),
        )
        self.random.shuffle(columns)
        header = [
            self.random.choice([name, name.upper(), f" {name.replace('_', ' ')}*"])
            for name in columns
        ]
        records = [
            [factory().get(name) or "" for name in [*columns, "surplus"]]
            for _ in range(self.random.randrange(4))
        ]
        ragged_records = [
            record[: self.random.choice([len(columns)] * 4 + [2, 99])]
            for record in records
        ]
        line_ending = self.random.choice(["\n", "\r\n", "\n\n"])
        text = line_ending.join(
            ",".join(map(self.csv_cell, record)) for record in [header, *ragged_records]
        )
        prefix = self.random.choice(["", "\ufeff", "\ufeff\r\n", "\n"])
        content = self.random.choice([text, text + line_ending] * 6 + [""])
        return {"feed": feed, "file_name": f"{feed}.csv", "csv_text": prefix + content}

    def csv_cell(self, text: str) -> str:
        should_quote = (
            any(char in text for char in ',"\r\n') or self.random.random() < 0.2
        )
        return '"' + text.replace('"', '""') + '"' if should_quote else text
