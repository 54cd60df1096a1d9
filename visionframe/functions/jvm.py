"""Java UDFs compiled with Spark's bundled Janino compiler, so that installing the package does not require a JDK."""

from __future__ import annotations

import io
import weakref
import zipfile

from py4j.java_gateway import JavaClass, JavaObject, get_java_class
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from visionframe.runtime import new_scratch_path
from visionframe.sources.filesystem import Location

_class_loaders: weakref.WeakKeyDictionary[SparkContext, dict[str, JavaObject]] = (
    weakref.WeakKeyDictionary()
)


def call_java(
    spark: SparkSession,
    source: str,
    class_name: str,
    return_schema: str,
    argument: Column,
) -> Column:
    """Call the ``UDF1`` class ``class_name`` defined in ``source``, which returns a struct with ``return_schema``."""
    loaders = _class_loaders.setdefault(spark.sparkContext, {})
    udf_name = class_name.replace(".", "_").lower()
    if source not in loaders:
        loaders[source] = _compile_and_add_jar(spark, source)
    if not spark.catalog.functionExists(udf_name):
        # Spark would re-evaluate a deterministic UDF for every reference to its result.
        udf = _create_udf(
            spark, loaders[source].loadClass(class_name).newInstance(), return_schema
        ).asNondeterministic()
        spark._jsparkSession.udf().register(udf_name, udf)
    return F.call_udf(udf_name, argument)


def _create_udf(
    spark: SparkSession, function: JavaObject, return_schema: str
) -> JavaObject:
    """Create the UDF via reflection, because Py4J sometimes resolves to the untyped overload, which Spark rejects."""
    lang = spark._jvm.java.lang
    sql = spark._jvm.org.apache.spark.sql

    def to_java_pair(element_type: JavaClass, *values: JavaObject) -> JavaObject:
        array = spark.sparkContext._gateway.new_array(element_type, 2)
        array[0], array[1] = values
        return array

    signature = to_java_pair(
        lang.Class,
        get_java_class(sql.api.java.UDF1),
        get_java_class(sql.types.DataType),
    )
    overload = get_java_class(sql.functions).getMethod("udf", signature)
    return overload.invoke(
        None,
        to_java_pair(lang.Object, function, sql.types.DataType.fromDDL(return_schema)),
    )


def _compile_and_add_jar(spark: SparkSession, source: str) -> JavaObject:
    """Compile the source, distribute the classes to the executors as a JAR, and return their class loader."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(source)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for class_name, bytecode in compiler.getBytecodes().items():
            archive.writestr(f"{class_name.replace('.', '/')}.class", bytecode)
    jar = Location(spark, f"{new_scratch_path(spark, 'functions')}.jar")
    jar.write(buffer.getvalue())
    spark._jsc.addJar(jar.url)
    return compiler.getClassLoader()
