"""Schemas, keys and column mappings for the ten entities of the open-data API.

This module is configuration. Field names match the source. To add an entity, define it here and add an
endpoint in :mod:`hemicycle.ingest.endpoints`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
NUMBER = DoubleType()


def make_struct(**fields: DataType) -> StructType:
    """Build a ``StructType`` from keyword arguments."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


AUDIT_FIELDS = make_struct(ingest_ts=TEXT, endpoint=TEXT, source_url=TEXT)


@dataclass(frozen=True)
class Entity:
    """The mapping from one type of raw record to its silver table.

    Attributes:
        name: The name of the endpoint, its landed file, and its bronze and silver tables.
        fields: The declared source schema. Undeclared fields pass through under their original names.
        renames: A mapping from dotted source path to silver column name.
        key: The silver columns that identify a record.
        critical: The silver column whose nulls the quality profile counts.
        timestamps, dates, amounts: The silver columns to cast to timestamps, dates and monetary amounts.
        lifted: Nested structs from which only the renamed fields are kept.
    """

    name: str
    fields: StructType
    renames: Mapping[str, str]
    key: tuple[str, ...]
    critical: str
    timestamps: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    amounts: tuple[str, ...] = ()
    lifted: tuple[str, ...] = ()

    @property
    def landed_fields(self) -> StructType:
        """The schema of a landed record: the source fields plus the ``_audit`` struct added at ingestion."""
        return StructType([*self.fields, StructField("_audit", AUDIT_FIELDS)])

    def source_of(self, column: str) -> str:
        """Return the dotted source path for a silver column."""
        return next(
            (path for path, name in self.renames.items() if name == column), column
        )


_AFFILIATION_RENAMES = {"siglaPartido": "sigla_partido", "siglaUf": "sigla_uf"}

PARTIES = Entity(
    "partidos",
    make_struct(id=LONG, uri=TEXT, sigla=TEXT, nome=TEXT),
    renames={"id": "id_partido", "sigla": "sigla_partido", "nome": "nome_partido"},
    key=("id_partido",),
    critical="sigla_partido",
)
MEMBERS = Entity(
    "deputados",
    make_struct(
        id=LONG,
        uri=TEXT,
        nome=TEXT,
        siglaPartido=TEXT,
        siglaUf=TEXT,
        idLegislatura=LONG,
        uriPartido=TEXT,
        urlFoto=TEXT,
        email=TEXT,
    ),
    renames={
        "id": "id_deputado",
        **_AFFILIATION_RENAMES,
        "idLegislatura": "id_legislatura",
        "uriPartido": "uri_partido",
        "urlFoto": "url_foto",
    },
    key=("id_deputado",),
    critical="sigla_partido",
)
CAUCUSES = Entity(
    "frentes",
    make_struct(id=LONG, uri=TEXT, titulo=TEXT, idLegislatura=LONG),
    renames={
        "id": "id_frente",
        "titulo": "nome_frente",
        "idLegislatura": "id_legislatura",
    },
    key=("id_frente",),
    critical="nome_frente",
)
MEMBERSHIPS = Entity(
    "frente_membros",
    make_struct(
        _parent_id=LONG,
        id=LONG,
        nome=TEXT,
        siglaPartido=TEXT,
        siglaUf=TEXT,
        idLegislatura=LONG,
        titulo=TEXT,
        codTitulo=LONG,
    ),
    renames={
        "_parent_id": "id_frente",
        "id": "id_deputado",
        "nome": "nome_deputado",
        **_AFFILIATION_RENAMES,
    },
    key=("id_frente", "id_deputado"),
    critical="sigla_partido",
)
BODIES = Entity(
    "orgaos",
    make_struct(
        id=LONG,
        uri=TEXT,
        sigla=TEXT,
        nome=TEXT,
        apelido=TEXT,
        codTipoOrgao=LONG,
        tipoOrgao=TEXT,
        dataInicio=TEXT,
        dataFim=TEXT,
    ),
    renames={
        "id": "id_orgao",
        "sigla": "sigla_orgao",
        "nome": "nome_orgao",
        "codTipoOrgao": "cod_tipo_orgao",
        "tipoOrgao": "tipo_orgao",
        "dataInicio": "data_inicio",
        "dataFim": "data_fim",
    },
    key=("id_orgao",),
    critical="nome_orgao",
    dates=("data_inicio", "data_fim"),
)
EVENTS = Entity(
    "eventos",
    make_struct(
        id=LONG,
        uri=TEXT,
        dataHoraInicio=TEXT,
        dataHoraFim=TEXT,
        situacao=TEXT,
        descricaoTipo=TEXT,
        descricao=TEXT,
        localEvento=make_struct(nome=TEXT, predio=TEXT, sala=TEXT, andar=TEXT),
        orgaos=ArrayType(make_struct(id=LONG, sigla=TEXT, nome=TEXT)),
    ),
    renames={
        "id": "id_evento",
        "dataHoraInicio": "data_hora_inicio",
        "dataHoraFim": "data_hora_fim",
        "descricaoTipo": "descricao_tipo",
    },
    key=("id_evento",),
    critical="data_hora_inicio",
    timestamps=("data_hora_inicio", "data_hora_fim"),
)
ATTENDANCE = Entity(
    "evento_deputados",
    make_struct(
        _parent_id=LONG,
        id=LONG,
        nome=TEXT,
        siglaPartido=TEXT,
        siglaUf=TEXT,
        idLegislatura=LONG,
    ),
    renames={"_parent_id": "id_evento", "id": "id_deputado", **_AFFILIATION_RENAMES},
    key=("id_evento", "id_deputado"),
    critical="sigla_partido",
)
BALLOTS = Entity(
    "votacoes",
    make_struct(
        id=TEXT,
        uri=TEXT,
        data=TEXT,
        dataHoraRegistro=TEXT,
        siglaOrgao=TEXT,
        descricao=TEXT,
        aprovacao=LONG,
    ),
    renames={"id": "id_votacao", "dataHoraRegistro": "data_hora_registro"},
    key=("id_votacao",),
    critical="data_hora_registro",
    timestamps=("data_hora_registro",),
)
VOTES = Entity(
    "votacao_votos",
    make_struct(
        _parent_id=TEXT,
        deputado_=make_struct(
            id=LONG,
            uri=TEXT,
            nome=TEXT,
            siglaPartido=TEXT,
            siglaUf=TEXT,
            idLegislatura=LONG,
        ),
        tipoVoto=TEXT,
        dataRegistroVoto=TEXT,
    ),
    renames={
        "_parent_id": "id_votacao",
        "deputado_.id": "id_deputado",
        "deputado_.nome": "nome_deputado",
        "deputado_.siglaPartido": "sigla_partido",
        "deputado_.siglaUf": "sigla_uf",
        "tipoVoto": "tipo_voto",
        "dataRegistroVoto": "data_registro_voto",
    },
    key=("id_votacao", "id_deputado"),
    critical="tipo_voto",
    timestamps=("data_registro_voto",),
    lifted=("deputado_",),
)
EXPENSES = Entity(
    "deputado_despesas",
    make_struct(
        _parent_id=LONG,
        codDocumento=TEXT,
        ano=INT,
        mes=INT,
        tipoDespesa=TEXT,
        tipoDocumento=TEXT,
        numDocumento=TEXT,
        dataDocumento=TEXT,
        valorDocumento=NUMBER,
        valorLiquido=NUMBER,
        valorGlosa=NUMBER,
        nomeFornecedor=TEXT,
        cnpjCpfFornecedor=TEXT,
        urlDocumento=TEXT,
    ),
    renames={
        "_parent_id": "id_deputado",
        "codDocumento": "cod_documento",
        "tipoDespesa": "tipo_despesa",
        "tipoDocumento": "tipo_documento",
        "numDocumento": "num_documento",
        "dataDocumento": "data_documento",
        "valorDocumento": "valor_documento",
        "valorLiquido": "valor_liquido",
        "valorGlosa": "valor_glosa",
        "nomeFornecedor": "nome_fornecedor",
        "cnpjCpfFornecedor": "cnpj_fornecedor",
        "urlDocumento": "url_documento",
    },
    key=("id_deputado", "cod_documento"),
    critical="valor_liquido",
    timestamps=("data_documento",),
    amounts=("valor_documento", "valor_liquido", "valor_glosa"),
)

ENTITIES = {
    entity.name: entity
    for entity in (
        PARTIES,
        MEMBERS,
        CAUCUSES,
        MEMBERSHIPS,
        BODIES,
        EVENTS,
        ATTENDANCE,
        BALLOTS,
        VOTES,
        EXPENSES,
    )
}

# The years of the first legislative term that was ingested.
TERM_YEARS = range(2023, 2027)
# A ballot whose description contains this marker reports a vote total, which identifies it as a roll call.
ROLL_CALL_MARKER = "Total:"


def term_years_to_date(today: date | None = None) -> range:
    """Return the years from the start of ``TERM_YEARS`` through the current year."""
    return range(TERM_YEARS[0], (today or datetime.now(timezone.utc)).year + 1)
