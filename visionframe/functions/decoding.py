"""Decode a binary column of JPEG or PNG files with the ImageIO readers built into every executor's JVM.

Spark's image data source produces the same pixels, but it only accepts paths resolved on the driver and adds
several milliseconds of overhead per file. This module uses a Java UDF instead.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession

from visionframe.functions.jvm import call_java

_RESULT_SCHEMA = "height int, width int, n_channels int, pixels binary, cut_off boolean"

_JAVA_SOURCE = """
package visionframe;

import java.awt.color.ColorSpace;
import java.awt.image.BufferedImage;
import java.awt.image.DataBufferByte;
import java.io.ByteArrayInputStream;
import javax.imageio.ImageIO;
import javax.imageio.stream.MemoryCacheImageInputStream;
import org.apache.spark.sql.RowFactory;
import org.apache.spark.sql.api.java.UDF1;

public class DecodePhoto implements UDF1 {
    public Object call(Object value) {
        byte[] content = (byte[]) value;
        BufferedImage image = content == null ? null : read(content);
        if (image == null) return null;

        boolean grey = image.getColorModel().getColorSpace().getType() == ColorSpace.TYPE_GRAY;
        int channels = grey ? 1 : image.getColorModel().hasAlpha() ? 4 : 3;
        byte[] pixels = pixels(image, channels);
        Object[] frame = {image.getHeight(), image.getWidth(), channels, pixels, isCutOff(content, pixels)};
        return RowFactory.create(frame);
    }

    private static byte[] pixels(BufferedImage image, int channels) {
        // An ordinary colour photo is decoded straight into the layout of a frame.
        if (image.getType() == BufferedImage.TYPE_3BYTE_BGR && image.getColorModel().getColorSpace().isCS_sRGB()) {
            return ((DataBufferByte) image.getRaster().getDataBuffer()).getData();
        }
        int height = image.getHeight(), width = image.getWidth(), next = 0;
        byte[] pixels = new byte[Math.multiplyExact(height * width, channels)];
        int[] row = new int[width];
        for (int y = 0; y < height; y++) {
            if (channels == 1) image.getRaster().getSamples(0, y, width, 1, 0, row);
            else image.getRGB(0, y, width, 1, row, 0, width);
            for (int x = 0; x < width; x++) {
                for (int channel = 0; channel < channels; channel++) pixels[next++] = (byte) (row[x] >> 8 * channel);
            }
        }
        return pixels;
    }

    private static BufferedImage read(byte[] content) {
        try {
            return ImageIO.read(new MemoryCacheImageInputStream(new ByteArrayInputStream(content)));
        } catch (Exception damaged) {
            return null;
        } catch (OutOfMemoryError absurdSizeInHeader) {
            return null;
        }
    }

    // The rest of a truncated JPEG is filled with mid-grey, and no end marker follows the start of its pixel data.
    private static boolean isCutOff(byte[] content, byte[] pixels) {
        for (int i = Math.max(pixels.length - 3, 0); i < pixels.length; i++) {
            if (pixels[i] != (byte) 0x80) return false;
        }
        boolean jpeg = content[0] == (byte) 0xff && content[1] == (byte) 0xd8;
        return jpeg && lastMarker(content, 0xd9) < lastMarker(content, 0xda);
    }

    private static int lastMarker(byte[] content, int marker) {
        int i = content.length - 2;
        while (i >= 0 && (content[i] != (byte) 0xff || content[i + 1] != (byte) marker)) i--;
        return i;
    }
}
"""


def decode_frame(spark: SparkSession, content: Column) -> Column:
    """Decode image bytes into a struct of frame columns and a ``cut_off`` truncation flag; null if undecodable."""
    return call_java(
        spark, _JAVA_SOURCE, "visionframe.DecodePhoto", _RESULT_SCHEMA, content
    )
